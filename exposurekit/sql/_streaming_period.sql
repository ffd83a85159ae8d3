-- Streaming-TV exposures of every conformed client over 2026-11-02 to 2026-12-13.
-- include conform_clients AS k
-- include match_campaigns AS mc
-- include stream_impressions AS i
WITH cr AS (
  SELECT DISTINCT u.c.crtv_key, u.c.crtv_id, u.c.crtv_nm FROM ad_campaign a, UNNEST(a.creatives) AS u(c)
), mz AS (
  SELECT u.z.zip_key, m.dma_cd FROM market m, UNNEST(m.zips) AS u(z) WHERE u.z.eff_end_dt = DATE '2099-12-31'
), zz AS (
  SELECT u.z.zip_key, a.utc_offst_num FROM ad_zone a, UNNEST(a.zips) AS u(z)
  WHERE a.eff_end_dt = DATE '2099-12-31' AND a.utc_offst_num IS NOT NULL AND a.inact_ind IS NOT NULL
    AND a.inact_ind <> 1 AND u.z.sys_eff_end_dt = DATE '2099-12-31'
)
SELECT DISTINCT CAST(ac.cmpgn_id AS VARCHAR) AS campaign, 'STREAMING_TV' AS product, coalesce(i.site_nm, '-1') AS channel,
       k.client_id, k.client_name, coalesce(mz.dma_cd, '-1') AS geography, coalesce(h.blockgraph_id, '-1') AS bgid,
       coalesce(i.parsed_dvic_nm, '-1') AS station, cr.crtv_id AS spot_id, coalesce(cr.crtv_nm, '-1') AS spot_name,
       coalesce(i.evnt_dur, -1) AS spot_length, TIMESTAMP '1969-12-31 23:59:59' AS spot_start_ts_utc,
       zz.utc_offst_num AS spot_local_utc_offset, i.evnt_utc_ts AS viewership_start_ts_utc
FROM i
JOIN mc ON mc.cmpgn_key = i.cmpgn_key
JOIN k ON k.customer_key = mc.cust_key
JOIN household_link h ON h.sbsc_guid_key = i.sbsc_guid_key AND h.curr_flg = 'Y'
JOIN subscriber s ON s.sbsc_guid_key = i.sbsc_guid_key AND s.eff_end_dt = DATE '2099-12-31'
JOIN mz ON mz.zip_key = s.zip_key
JOIN cr ON cr.crtv_key = i.crtv_key
JOIN zz ON zz.zip_key = s.zip_key
JOIN ad_campaign ac ON ac.cmpgn_key = i.cmpgn_key
WHERE i.site_sctn_key <> -1
