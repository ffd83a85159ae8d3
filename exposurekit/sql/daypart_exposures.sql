-- include exposure_batch AS e
SELECT product, CAST(hour(viewership_start_ts_utc + to_hours(spot_local_utc_offset)) AS INTEGER) AS local_hour,
       count(*) AS exposures, CAST(sum(impression_contribution) AS DECIMAL(28, 6)) AS weighted
FROM e GROUP BY ALL
