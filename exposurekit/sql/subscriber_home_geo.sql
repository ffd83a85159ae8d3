WITH mz AS (
  SELECT u.z.zip_key, coalesce(m.dma_cd, '-1') AS geography
  FROM market m, UNNEST(m.zips) AS u(z) WHERE u.z.eff_end_dt = DATE '2099-12-31'
), zz AS (
  SELECT u.z.zip_key, a.utc_offst_num AS utc_offset
  FROM ad_zone a, UNNEST(a.zips) AS u(z)
  WHERE a.eff_end_dt = DATE '2099-12-31' AND a.utc_offst_num IS NOT NULL AND a.inact_ind IS NOT NULL
    AND a.inact_ind <> 1 AND u.z.sys_eff_end_dt = DATE '2099-12-31'
)
SELECT DISTINCT s.sbsc_guid_key, s.zip_key, mz.geography, zz.utc_offset
FROM subscriber s JOIN mz ON mz.zip_key = s.zip_key JOIN zz ON zz.zip_key = s.zip_key
WHERE s.eff_end_dt = DATE '2099-12-31'
