-- Traffic ids of current, in-use CRM accounts with an undeleted opportunity carrying the opt-in tag.
SELECT DISTINCT t.cstm_trfc_id, a.acct_id, a.acct_nm
FROM crm_account a, UNNEST(a.traffic_ids) AS u(t)
WHERE a.eff_end_dt IN ('2099-12-31', '2099/12/31')
  AND a.sf_use_flg = 1
  AND len(list_filter(a.opportunities,
          lambda o: o.src_del_flg = 0 AND contains(upper(o.desc_attribution), '#SITEATTRIBUTION'))) > 0
  AND t.current_flg = 'Y'
  AND t.cstm_trfc_typ = 'Account'
