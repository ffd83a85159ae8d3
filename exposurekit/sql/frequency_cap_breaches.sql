-- include exposure_batch AS e
SELECT client_id, campaign, bgid,
       coalesce(CAST(viewership_start_ts_utc + to_hours(spot_local_utc_offset) AS DATE),
                CAST(viewership_start_ts_utc AS DATE)) AS local_date,
       count(*) AS exposures, list_sort(list(DISTINCT product)) AS products
FROM e WHERE bgid <> '-1' GROUP BY ALL HAVING count(*) > 3
