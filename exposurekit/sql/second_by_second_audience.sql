-- Tunings that watch each second of an ad copy, at second 0 and wherever their number changes.
WITH t AS (
  SELECT DISTINCT * FROM tuning_event
  WHERE sbsc_guid_key <> -1 AND spot_lgth > 0 AND ad_tuning_evnt_end_ts IS NOT NULL
), s AS (
  SELECT t.spot_key, t.spot_lgth, CAST(x.s AS INTEGER) AS second,
         count(*) FILTER (WHERE t.ad_tuning_evnt_start_ts <= t.ad_evnt_start_ts + to_seconds(x.s)
                            AND t.ad_evnt_start_ts + to_seconds(x.s) < t.ad_tuning_evnt_end_ts) AS tuned,
         count(*) AS tunings
  FROM t, UNNEST(range(t.spot_lgth)) AS x(s)
  GROUP BY ALL
)
SELECT spot_key, spot_lgth, second, tuned, tunings, tuned / CAST(tunings AS DOUBLE) AS share
FROM s
QUALIFY second = 0 OR tuned <> lag(tuned) OVER (PARTITION BY spot_key, spot_lgth ORDER BY second)
