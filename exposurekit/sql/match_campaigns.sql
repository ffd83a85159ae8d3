-- Orders linked to campaigns: either candidate equals the customer's untrimmed number, the campaign
-- number or name contains the contract number by LIKE rules, and the flight does not end before it starts.
-- include advertiser_campaigns AS p
SELECT c.cust_key, o.cust_id, o.ctrc_nbr, o.eclipse_regn_nm, p.cmpgn_start_dt AS strt_dt, p.cmpgn_end_dt AS end_dt,
       p.cmpgn_key, p.advtsr_id, p.advtsr_nm
FROM sales_order o
JOIN ad_customer c ON c.cust_id = o.cust_id AND c.eclipse_regn_nm = o.eclipse_regn_nm
JOIN p ON (p.cmpgn_nbr LIKE '%' || o.ctrc_nbr || '%' OR p.cmpgn_nm LIKE '%' || o.ctrc_nbr || '%')
      AND (p.cust_nbr_eid = c.cust_nbr OR p.cust_nbr_anm = c.cust_nbr)
      AND p.cmpgn_end_dt >= p.cmpgn_start_dt
