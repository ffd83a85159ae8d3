WITH mk AS (
  SELECT u.z.zip_key, count(DISTINCT u.dma_cd_key) AS markets
  FROM (SELECT m.dma_cd_key, u.z FROM market m, UNNEST(m.zips) AS u(z)) u
  WHERE u.z.eff_end_dt = DATE '2099-12-31' GROUP BY 1
), zn AS (
  SELECT u.z.zip_key, count(DISTINCT u.syscode_key) AS usable_zones
  FROM (SELECT a.*, u.z FROM ad_zone a, UNNEST(a.zips) AS u(z)) u
  WHERE u.eff_end_dt = DATE '2099-12-31' AND u.utc_offst_num IS NOT NULL AND u.inact_ind IS NOT NULL
    AND u.inact_ind <> 1 AND u.z.sys_eff_end_dt = DATE '2099-12-31'
  GROUP BY 1
), sb AS (
  SELECT zip_key, count(*) AS subscribers FROM subscriber WHERE eff_end_dt = DATE '2099-12-31' GROUP BY 1
), allz AS (
  SELECT zip_key FROM sb
  UNION SELECT u.z.zip_key FROM market m, UNNEST(m.zips) AS u(z)
  UNION SELECT u.z.zip_key FROM ad_zone a, UNNEST(a.zips) AS u(z)
)
SELECT allz.zip_key, coalesce(mk.markets, 0) AS markets, coalesce(zn.usable_zones, 0) AS usable_zones,
       coalesce(sb.subscribers, 0) AS subscribers
FROM allz LEFT JOIN mk ON mk.zip_key = allz.zip_key LEFT JOIN zn ON zn.zip_key = allz.zip_key
LEFT JOIN sb ON sb.zip_key = allz.zip_key
WHERE coalesce(mk.markets, 0) <> 1 OR coalesce(zn.usable_zones, 0) <> 1
