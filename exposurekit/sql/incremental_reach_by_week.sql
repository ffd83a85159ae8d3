-- include exposure_batch AS e
WITH seen AS (
  SELECT DISTINCT client_id, bgid, product, CAST(date_trunc('week', viewership_start_ts_utc) AS date) AS week_start FROM e),
weeks AS (SELECT DISTINCT client_id, week_start FROM seen),
reached AS (
  SELECT w.client_id, w.week_start, s.bgid, bool_or(s.product = 'LINEAR') AS lin, bool_or(s.product = 'STREAMING_TV') AS str
  FROM weeks w LEFT JOIN seen s
    ON s.client_id IS NOT DISTINCT FROM w.client_id AND s.week_start <= w.week_start AND s.bgid <> '-1'
  GROUP BY ALL)
SELECT client_id, week_start, count(*) FILTER (lin) AS linear_households, count(*) FILTER (str) AS streaming_households,
       count(*) FILTER (str AND NOT lin) AS incremental_households, count(*) FILTER (lin OR str) AS total_households
FROM reached GROUP BY ALL
