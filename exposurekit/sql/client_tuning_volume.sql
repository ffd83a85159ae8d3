WITH g AS (
  SELECT cust_key, count(*) AS rows,
         count(DISTINCT sbsc_guid_key) FILTER (WHERE sbsc_guid_key <> -1) AS subscribers
  FROM tuning_event GROUP BY cust_key
)
SELECT cust_key, rows, CAST(rows AS DOUBLE) / sum(rows) OVER () AS share, subscribers,
       CAST(dense_rank() OVER (ORDER BY rows DESC) AS INTEGER) AS volume_rank
FROM g
