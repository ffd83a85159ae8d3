-- include advertiser_campaigns AS p
WITH o AS (SELECT DISTINCT ord_nbr, eclipse_regn_nm, ctrc_nbr, cust_id FROM sales_order),
matched AS (
  SELECT DISTINCT o.ord_nbr
  FROM o JOIN ad_customer c ON c.cust_id = o.cust_id AND c.eclipse_regn_nm = o.eclipse_regn_nm
  JOIN p ON (p.cmpgn_nbr LIKE '%' || o.ctrc_nbr || '%' OR p.cmpgn_nm LIKE '%' || o.ctrc_nbr || '%')
        AND (p.cust_nbr_eid = c.cust_nbr OR p.cust_nbr_anm = c.cust_nbr)
        AND p.cmpgn_end_dt >= p.cmpgn_start_dt
)
SELECT o.ord_nbr, o.eclipse_regn_nm, o.ctrc_nbr, o.cust_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ad_customer c WHERE c.cust_id = o.cust_id AND c.eclipse_regn_nm = o.eclipse_regn_nm)
            THEN 'no_customer' WHEN o.ctrc_nbr IS NULL THEN 'no_contract' ELSE 'no_campaign' END AS reason
FROM o WHERE o.ord_nbr NOT IN (SELECT ord_nbr FROM matched)
