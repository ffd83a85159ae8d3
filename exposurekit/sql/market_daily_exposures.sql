-- include exposure_batch AS e
SELECT geography, product, CAST(viewership_start_ts_utc AS DATE) AS view_date, count(*) AS exposures,
       CAST(sum(impression_contribution) AS DECIMAL(28, 6)) AS weighted,
       count(DISTINCT bgid) FILTER (WHERE bgid <> '-1') AS households
FROM e GROUP BY ALL
