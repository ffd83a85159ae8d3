-- Reached and unreached households of each client by home market and active weeks.
-- include linear_household_ids AS ids
-- include subscriber_home_geo AS geo
-- include exposure_batch AS e
WITH h AS (
  SELECT ids.bgid, coalesce(min(geo.geography), '-1') AS market,
         count(DISTINCT date_trunc('week', t.ad_evnt_start_ts)) AS active_weeks
  FROM ids
  LEFT JOIN geo ON geo.sbsc_guid_key = ids.sbsc_guid_key AND ids.sbsc_guid_key <> -1
  LEFT JOIN tuning_event t ON t.sbsc_guid_key = ids.sbsc_guid_key AND ids.sbsc_guid_key <> -1
    AND CAST(t.ad_evnt_start_ts AS DATE) BETWEEN DATE '2026-11-02' AND DATE '2026-12-13'
  WHERE ids.bgid <> '-1'
  GROUP BY ids.bgid
), reached AS (
  SELECT x.client_id, h.market, h.active_weeks, count(*) AS exposed
  FROM (SELECT DISTINCT client_id, bgid FROM e) x JOIN h ON h.bgid = x.bgid
  GROUP BY ALL
), everyone AS (SELECT market, active_weeks, count(*) AS households FROM h GROUP BY ALL)
SELECT r.client_id, r.market, CAST(r.active_weeks AS INTEGER) AS active_weeks, r.exposed,
       a.households - r.exposed AS controls,
       CASE WHEN a.households > r.exposed THEN r.exposed / CAST(a.households - r.exposed AS DOUBLE) END AS weight
FROM reached r JOIN everyone a ON a.market = r.market AND a.active_weeks = r.active_weeks
