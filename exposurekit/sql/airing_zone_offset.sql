SELECT DISTINCT a.ad_evnt_key, a.stn_key, a.ad_evnt_start_dt, coalesce(a.stn_norm_nm, '-1') AS station,
       a.syscode, z.utc_offst_num AS utc_offset
FROM ad_airing a JOIN ad_zone z ON z.syscode = a.syscode
WHERE z.eff_end_dt = DATE '2099-12-31'
