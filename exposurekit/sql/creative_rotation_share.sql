-- include exposure_batch AS e
WITH c AS (SELECT campaign, spot_id, count(*) AS exposures FROM e WHERE product = 'STREAMING_TV' GROUP BY ALL)
SELECT campaign, spot_id, exposures, CAST(exposures AS DOUBLE) / sum(exposures) OVER (PARTITION BY campaign) AS share FROM c
