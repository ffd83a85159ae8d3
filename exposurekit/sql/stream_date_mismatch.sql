SELECT evnt_utc_dt, CAST(evnt_utc_ts AS DATE) AS ts_date, count(*) AS rows,
       count(*) FILTER (WHERE evnt_nm = 'defaultImpression' AND exclude_rec = 0 AND sbsc_guid_key <> -1) AS impressions
FROM stream_event
WHERE evnt_utc_dt IS DISTINCT FROM CAST(evnt_utc_ts AS DATE)
GROUP BY 1, 2
