-- Advertising customers matched to current client master rows by trimmed number and aliased region.
SELECT c.cust_key AS customer_key,
       m.cust_nm AS client_name,
       trim(c.cust_nbr, ' ') AS cust_nbr,
       CASE WHEN c.eclipse_regn_nm = 'STLOUIS' THEN 'SAINTLOUIS' ELSE c.eclipse_regn_nm END AS eclipse_regn_nm,
       m.rbi_src_cd || '-' || substr(trim(c.cust_nbr, ' '), 1, 10) AS client_id
FROM ad_customer c
JOIN customer_master m
  ON trim(m.cust_nbr, ' ') = trim(c.cust_nbr, ' ')
 AND m.rbi_src = CASE WHEN c.eclipse_regn_nm = 'STLOUIS' THEN 'SAINTLOUIS' ELSE c.eclipse_regn_nm END
WHERE m.eff_end_dt = DATE '2099-12-31'
