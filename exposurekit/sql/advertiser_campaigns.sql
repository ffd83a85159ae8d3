-- include resolve_advertisers AS r
SELECT DISTINCT r.cust_nbr, r.cust_nbr_eid, r.cust_nbr_anm, r.advtsr_id, r.advtsr_nm, c.cmpgn_nm, c.cmpgn_nbr,
       c.cmpgn_id, c.cmpgn_key, CAST(c.cmpgn_start_ts AS DATE) AS cmpgn_start_dt,
       CAST(c.cmpgn_end_ts AS DATE) AS cmpgn_end_dt
FROM ad_campaign c JOIN r ON c.advtsr_key = r.ad_key
