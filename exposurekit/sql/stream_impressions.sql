-- Impressions of known subscribers over the reporting period (2026-11-02 to 2026-12-13), copies removed.
SELECT DISTINCT ad_evnt_key, site_key, site_nm, sbsc_guid_key, stn_key, dma_key, evnt_utc_ts, evnt_dur, crtv_key,
       site_sctn_key, parsed_dvic_nm, advtsr_key, cmpgn_key
FROM stream_event
WHERE evnt_utc_dt BETWEEN DATE '2026-11-02' AND DATE '2026-12-13'
  AND sbsc_guid_key <> -1 AND exclude_rec = 0 AND evnt_nm = 'defaultImpression'
