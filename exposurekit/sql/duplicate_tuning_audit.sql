WITH d AS (SELECT DISTINCT * FROM tuning_event)
SELECT t.ad_evnt_start_dt, t.total_rows, d2.distinct_rows, t.total_rows - d2.distinct_rows AS surplus
FROM (SELECT ad_evnt_start_dt, count(*) AS total_rows FROM tuning_event GROUP BY 1) t
JOIN (SELECT ad_evnt_start_dt, count(*) AS distinct_rows FROM d GROUP BY 1) d2
  ON t.ad_evnt_start_dt IS NOT DISTINCT FROM d2.ad_evnt_start_dt
