-- include resolve_advertisers AS r
SELECT ad_key, advtsr_id, advtsr_xtrn_id, advtsr_nm, cust_nbr_eid,
       CASE WHEN cust_nbr_eid IS NULL AND cust_nbr_anm IS NULL THEN 'no_candidate' ELSE 'unknown_number' END AS reason
FROM r WHERE cust_nbr IS NULL
