-- The latest verdict on each string and line, with the number of reviews that count.
WITH r AS (
  SELECT *, lower(trim(vrdct_txt, ' ')) AS verdict FROM secret_finding
  WHERE lower(trim(vrdct_txt, ' ')) IN ('secret', 'harmless')
)
SELECT cand_txt, line_txt, last(verdict ORDER BY rvw_ts, rvw_key) = 'secret' AS is_secret, count(*) AS reviews,
       count(DISTINCT verdict) = 2 AS disputed
FROM r
GROUP BY cand_txt, line_txt
