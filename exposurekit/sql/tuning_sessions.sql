-- Sessions: runs of a subscriber's distinct tuning rows with no start-to-start gap over 30 minutes.
WITH d AS (SELECT DISTINCT * FROM tuning_event WHERE sbsc_guid_key <> -1),
m AS (
  SELECT *, CASE WHEN lag(ad_tuning_evnt_start_ts) OVER w IS NULL
                   OR ad_tuning_evnt_start_ts > lag(ad_tuning_evnt_start_ts) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS is_new
  FROM d WINDOW w AS (PARTITION BY sbsc_guid_key ORDER BY ad_tuning_evnt_start_ts)
),
n AS (
  SELECT *, sum(is_new) OVER (PARTITION BY sbsc_guid_key ORDER BY ad_tuning_evnt_start_ts
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM m
)
SELECT sbsc_guid_key, min(ad_tuning_evnt_start_ts) AS session_start,
       coalesce(max(ad_tuning_evnt_end_ts), max(ad_tuning_evnt_start_ts)) AS session_end,
       count(*) AS tunings, count(DISTINCT ad_evnt_key) AS airings
FROM n GROUP BY sbsc_guid_key, session_no
