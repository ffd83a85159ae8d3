SELECT evnt_utc_dt, count(*) AS total_rows, count(DISTINCT ad_evnt_key) AS distinct_keys,
       count(*) - count(DISTINCT ad_evnt_key) AS surplus
FROM stream_event GROUP BY evnt_utc_dt
