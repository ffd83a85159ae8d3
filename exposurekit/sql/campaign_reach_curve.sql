-- include exposure_batch AS e
WITH d AS (SELECT DISTINCT campaign, product, CAST(viewership_start_ts_utc AS DATE) AS view_date FROM e),
f AS (
  SELECT campaign, product, bgid, min(CAST(viewership_start_ts_utc AS DATE)) AS first_date
  FROM e WHERE bgid <> '-1' GROUP BY ALL
)
SELECT d.campaign, d.product, d.view_date,
       (SELECT count(*) FROM f WHERE f.campaign IS NOT DISTINCT FROM d.campaign AND f.product = d.product
          AND f.first_date = d.view_date) AS new_households,
       (SELECT count(*) FROM f WHERE f.campaign IS NOT DISTINCT FROM d.campaign AND f.product = d.product
          AND f.first_date <= d.view_date) AS cumulative_households
FROM d
