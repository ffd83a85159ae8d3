-- Planned and delivered linear impressions of each order.
-- include _linear_rows AS r
WITH d AS (
  SELECT ord_nbr, count(*) AS exposures, sum(coalesce(impression_contribution, 0)) AS delivered
  FROM (SELECT DISTINCT * EXCLUDE (client_name, client_id, cust_key) FROM r) GROUP BY ord_nbr
), p AS (
  SELECT ord_nbr, sum(coalesce(pln_impr_cnt, 0)) AS planned
  FROM (SELECT DISTINCT * FROM order_plan
        WHERE eff_end_dt = DATE '2099-12-31' AND wk_strt_dt BETWEEN DATE '2026-11-02' AND DATE '2026-12-13')
  GROUP BY ord_nbr
)
SELECT ord_nbr, CAST(coalesce(planned, 0) AS BIGINT) AS planned, coalesce(exposures, 0) AS exposures,
       CAST(coalesce(delivered, 0) AS DECIMAL(28, 6)) AS delivered,
       CASE WHEN planned <> 0 THEN CAST(coalesce(delivered, 0) AS DOUBLE) / CAST(planned AS DOUBLE) END AS ratio
FROM d FULL JOIN p USING (ord_nbr)
