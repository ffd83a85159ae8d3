-- Impressions and households per campaign and UTC hour over every kept event.
SELECT cmpgn_key, date_trunc('hour', evnt_utc_ts) AS hour_start, count(DISTINCT ad_evnt_key) AS impressions,
       count(DISTINCT sbsc_guid_key) AS households
FROM stream_event
WHERE evnt_nm = 'defaultImpression' AND exclude_rec = 0 AND sbsc_guid_key <> -1
GROUP BY ALL
