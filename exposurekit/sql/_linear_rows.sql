-- Linear exposure rows, copies kept, of every conformed client over 2026-11-02 to 2026-12-13.
-- include conform_clients AS k
WITH t AS (
  SELECT t.*, date_diff('second', date_trunc('second', ad_tuning_evnt_start_ts),
                        date_trunc('second', ad_tuning_evnt_end_ts)) AS secs
  FROM tuning_event t
  WHERE t.ad_evnt_start_dt BETWEEN DATE '2026-11-02' AND DATE '2026-12-13' AND t.sbsc_guid_key <> -1
), sp AS (
  SELECT c.cust_key, u.s.spot_key, u.s.spot_ttl FROM ad_customer c, UNNEST(c.spots) AS u(s)
)
SELECT t.ord_nbr, o.ctrc_nbr AS campaign, 'LINEAR' AS product, 'CLASSIC' AS channel, k.client_name, k.client_id,
       coalesce(m.dma_cd, '-1') AS geography, coalesce(h.blockgraph_id, '-1') AS bgid,
       coalesce(a.stn_norm_nm, '-1') AS station, t.ad_evnt_key AS spot_id, coalesce(sp.spot_ttl, '-1') AS spot_name,
       coalesce(t.spot_lgth, -1) AS spot_length, t.ad_evnt_start_ts AS spot_start_ts_utc,
       z.utc_offst_num AS spot_local_utc_offset, t.ad_evnt_start_ts AS viewership_start_ts_utc, t.cust_key,
       CASE WHEN t.spot_lgth <> 0 THEN
         CAST(CAST(sign(t.secs) * sign(t.spot_lgth)
                   * ((2 * abs(t.secs) * 1000000 + abs(t.spot_lgth)) // (2 * abs(t.spot_lgth))) AS DECIMAL(18, 0))
              * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6))
       END AS impression_contribution
FROM t
JOIN k ON k.customer_key = t.cust_key
JOIN sales_order o ON o.ord_nbr = t.ord_nbr AND o.eclipse_regn_nm = t.eclipse_regn_nm
JOIN ad_airing a ON a.ad_evnt_key = t.ad_evnt_key AND a.stn_key = t.stn_key AND a.ad_evnt_start_dt = t.ad_evnt_start_dt
JOIN ad_zone z ON z.syscode = a.syscode AND z.eff_end_dt = DATE '2099-12-31'
JOIN market m ON m.dma_cd_key = t.dma_cd_key
JOIN sp ON sp.cust_key = t.cust_key AND sp.spot_key = t.spot_key
JOIN subscriber s ON s.sbsc_guid_key = t.sbsc_guid_key
JOIN household_link h ON h.sia_id = s.sia_id AND h.curr_flg = 'Y'
