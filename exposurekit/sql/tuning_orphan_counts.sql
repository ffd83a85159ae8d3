-- Tuning rows lacking each lookup, counted independently, with their share of all rows.
WITH t AS (SELECT * FROM tuning_event),
spots AS (SELECT c.cust_key, u.s.spot_key FROM ad_customer c, UNNEST(c.spots) AS u(s)),
zones AS (SELECT DISTINCT syscode FROM ad_zone WHERE eff_end_dt = DATE '2099-12-31'),
flags AS (
  SELECT
    NOT EXISTS (SELECT 1 FROM ad_airing a WHERE a.ad_evnt_key = t.ad_evnt_key AND a.stn_key = t.stn_key
                AND a.ad_evnt_start_dt = t.ad_evnt_start_dt) AS airing,
    NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.ord_nbr = t.ord_nbr AND o.eclipse_regn_nm = t.eclipse_regn_nm) AS "order",
    NOT EXISTS (SELECT 1 FROM ad_customer c WHERE c.cust_key = t.cust_key) AS customer,
    NOT EXISTS (SELECT 1 FROM spots p WHERE p.cust_key = t.cust_key AND p.spot_key = t.spot_key) AS spot,
    NOT EXISTS (SELECT 1 FROM market m WHERE m.dma_cd_key = t.dma_cd_key) AS market,
    (t.sbsc_guid_key = -1 OR NOT EXISTS (SELECT 1 FROM subscriber s WHERE s.sbsc_guid_key = t.sbsc_guid_key)) AS subscriber,
    (EXISTS (SELECT 1 FROM ad_airing a WHERE a.ad_evnt_key = t.ad_evnt_key AND a.stn_key = t.stn_key
             AND a.ad_evnt_start_dt = t.ad_evnt_start_dt)
     AND NOT EXISTS (SELECT 1 FROM ad_airing a JOIN zones z ON z.syscode = a.syscode
                     WHERE a.ad_evnt_key = t.ad_evnt_key AND a.stn_key = t.stn_key
                       AND a.ad_evnt_start_dt = t.ad_evnt_start_dt)) AS zone
  FROM t
),
counts AS (
  SELECT count(*) FILTER (WHERE airing) AS airing, count(*) FILTER (WHERE "order") AS "order",
         count(*) FILTER (WHERE customer) AS customer, count(*) FILTER (WHERE spot) AS spot,
         count(*) FILTER (WHERE market) AS market, count(*) FILTER (WHERE subscriber) AS subscriber,
         count(*) FILTER (WHERE zone) AS zone, count(*) AS total
  FROM flags
)
SELECT u."check", CAST(u.rows AS BIGINT) AS rows, CAST(u.rows AS DOUBLE) / counts.total AS share
FROM counts,
     (SELECT 'airing' AS "check", airing AS rows FROM counts UNION ALL SELECT 'order', "order" FROM counts
      UNION ALL SELECT 'customer', customer FROM counts UNION ALL SELECT 'spot', spot FROM counts
      UNION ALL SELECT 'market', market FROM counts UNION ALL SELECT 'subscriber', subscriber FROM counts
      UNION ALL SELECT 'zone', zone FROM counts) u
