-- include conform_clients AS k
-- include opted_in_accounts AS o
SELECT k.customer_key, k.client_name, k.cust_nbr, k.eclipse_regn_nm, k.client_id
FROM k JOIN o ON k.cust_nbr = trim(o.cstm_trfc_id, ' ')
