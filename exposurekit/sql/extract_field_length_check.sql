-- Bounded text values over 50 characters in the period's batch, with the rows holding each.
-- include exposure_batch AS e
WITH f AS (
  SELECT 'campaign' AS field, campaign AS value, product FROM e
  UNION ALL SELECT 'client_id', client_id, product FROM e
  UNION ALL SELECT 'station', station, product FROM e
)
SELECT field, value, product, count(*) AS rows FROM f WHERE length(value) > 50 GROUP BY ALL
