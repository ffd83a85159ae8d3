-- The drained impressions table: one row per event key of kept events, all 16 columns unchanged.
SELECT DISTINCT * FROM stream_event
WHERE evnt_nm = 'defaultImpression' AND exclude_rec = 0 AND sbsc_guid_key <> -1
