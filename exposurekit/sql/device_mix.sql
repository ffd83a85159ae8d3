-- include exposure_batch AS e
WITH c AS (SELECT client_id, station, count(*) AS exposures FROM e WHERE product = 'STREAMING_TV' GROUP BY ALL)
SELECT client_id, station, exposures, CAST(exposures AS DOUBLE) / sum(exposures) OVER (PARTITION BY client_id) AS share FROM c
