-- include exposure_batch AS e
WITH f AS (SELECT campaign, product, bgid, count(*) AS freq FROM e WHERE bgid <> '-1' GROUP BY ALL)
SELECT campaign, product, CAST(least(freq, 10) AS INTEGER) AS bucket, count(*) AS households FROM f GROUP BY ALL
