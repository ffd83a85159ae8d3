WITH c AS (
  SELECT cmpgn_key, cmpgn_id, advtsr_key, CAST(cmpgn_start_ts AS DATE) AS start_dt, CAST(cmpgn_end_ts AS DATE) AS end_dt
  FROM ad_campaign
)
SELECT *, CASE WHEN end_dt IS NULL THEN 'no_end' WHEN start_dt IS NULL THEN 'no_start' ELSE 'ends_before_start' END AS reason
FROM c WHERE end_dt IS NULL OR start_dt IS NULL OR end_dt < start_dt
