-- include exposure_batch AS e
WITH c AS (SELECT client_id, station, count(*) AS exposures FROM e WHERE product = 'LINEAR' GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY client_id ORDER BY exposures DESC) AS INTEGER) AS station_rank FROM c)
SELECT * FROM r WHERE station_rank <= 5
