-- include parse_advertisers AS p
WITH known AS (SELECT DISTINCT trim(cust_nbr, ' ') AS nbr FROM ad_customer WHERE cust_nbr IS NOT NULL)
SELECT p.*,
       CASE WHEN p.cust_nbr_eid IN (SELECT nbr FROM known) THEN p.cust_nbr_eid
            WHEN p.cust_nbr_anm IN (SELECT nbr FROM known) THEN p.cust_nbr_anm END AS cust_nbr
FROM p
