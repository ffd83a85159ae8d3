-- Households each client reached per market, those living there, and the market's share reached.
-- include exposure_batch AS e
-- include subscriber_home_geo AS geo
WITH u AS (
  SELECT DISTINCT g.geography, h.blockgraph_id AS bgid
  FROM household_link h JOIN geo g ON g.sbsc_guid_key = h.sbsc_guid_key
  WHERE h.curr_flg = 'Y' AND h.blockgraph_id IS NOT NULL
), r AS (SELECT DISTINCT client_id, geography, bgid FROM e WHERE bgid <> '-1'),
sizes AS (SELECT geography, count(*) AS market_households FROM u GROUP BY geography),
pc AS (
  SELECT r.client_id, r.geography, count(*) AS reached_households,
         count(u.bgid) AS reached_in_market
  FROM r LEFT JOIN u ON u.geography = r.geography AND u.bgid = r.bgid
  GROUP BY r.client_id, r.geography
)
SELECT pc.client_id, pc.geography, pc.reached_households, pc.reached_in_market,
       coalesce(s.market_households, 0) AS market_households,
       CAST(pc.reached_in_market AS DOUBLE) / s.market_households AS penetration
FROM pc LEFT JOIN sizes s ON s.geography = pc.geography
