-- Impressions per live campaign inside and outside its flight over the reporting period.
WITH c AS (
  SELECT cmpgn_key, CAST(cmpgn_start_ts AS DATE) AS start_dt, CAST(cmpgn_end_ts AS DATE) AS end_dt FROM ad_campaign
), i AS (
  SELECT DISTINCT cmpgn_key, ad_evnt_key, evnt_utc_dt FROM stream_event
  WHERE evnt_utc_dt BETWEEN DATE '2026-11-02' AND DATE '2026-12-13'
    AND sbsc_guid_key <> -1 AND exclude_rec = 0 AND evnt_nm = 'defaultImpression'
)
SELECT c.cmpgn_key, c.start_dt, c.end_dt, CAST(c.end_dt - c.start_dt + 1 AS INTEGER) AS flight_days,
       count(i.ad_evnt_key) FILTER (WHERE i.evnt_utc_dt BETWEEN c.start_dt AND c.end_dt) AS in_flight,
       count(i.ad_evnt_key) FILTER (WHERE NOT (i.evnt_utc_dt BETWEEN c.start_dt AND c.end_dt)) AS outside,
       CAST(count(i.ad_evnt_key) FILTER (WHERE i.evnt_utc_dt BETWEEN c.start_dt AND c.end_dt) AS DOUBLE)
         / (c.end_dt - c.start_dt + 1) AS per_flight_day
FROM c LEFT JOIN i ON i.cmpgn_key = c.cmpgn_key
WHERE c.end_dt >= c.start_dt
GROUP BY c.cmpgn_key, c.start_dt, c.end_dt
