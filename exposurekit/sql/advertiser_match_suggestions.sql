-- The customer number whose names are most like each unresolved advertiser's, every pair compared.
-- include unresolved_advertisers AS u
WITH a AS (
  SELECT ad_key, advtsr_id, advtsr_xtrn_id, advtsr_nm,
         list_distinct(regexp_extract_all(lower(coalesce(advtsr_nm, '')), '[\p{L}\p{Nd}]+')) AS words
  FROM u
), c AS (
  SELECT DISTINCT trim(cust_nbr, ' ') AS nbr,
         list_distinct(regexp_extract_all(lower(concat_ws(' ', cust_nm, cust_nbr)), '[\p{L}\p{Nd}]+')) AS words
  FROM ad_customer WHERE cust_nbr IS NOT NULL
), scored AS (
  SELECT n.words, c.nbr, max(len(list_intersect(n.words, c.words))
                             / CAST(len(list_distinct(list_concat(n.words, c.words))) AS DOUBLE)) AS score
  FROM (SELECT DISTINCT words FROM a) n, c
  WHERE len(list_intersect(n.words, c.words)) > 0
  GROUP BY ALL HAVING score >= 0.5
), best AS (
  SELECT words, score, count(*) AS candidates, min(nbr) AS nbr FROM scored GROUP BY words, score
  QUALIFY row_number() OVER (PARTITION BY words ORDER BY score DESC) = 1
)
SELECT a.ad_key, a.advtsr_id, a.advtsr_xtrn_id, a.advtsr_nm, best.score,
       coalesce(best.candidates, 0) AS candidates, CASE WHEN best.candidates = 1 THEN best.nbr END AS cust_nbr
FROM a LEFT JOIN best ON best.words = a.words
