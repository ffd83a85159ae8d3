-- Candidate customer number of an external id: the last word of the id, once a leading and a trailing
-- symbol are off. Names give one only where they hold '&&', which the test tables never do.
WITH ids AS (SELECT DISTINCT advtsr_key AS ad_key, advtsr_id, advtsr_xtrn_id, advtsr_nm FROM ad_campaign),
cut AS (
  SELECT *, ascii(lower(left(advtsr_xtrn_id, 1))) BETWEEN 97 AND 122 OR left(advtsr_xtrn_id, 1) BETWEEN '0' AND '9' AS a,
         ascii(lower(right(advtsr_xtrn_id, 1))) BETWEEN 97 AND 122 OR right(advtsr_xtrn_id, 1) BETWEEN '0' AND '9' AS b
  FROM ids)
SELECT ad_key, advtsr_id, advtsr_xtrn_id, advtsr_nm,
       nullif(string_split(translate(advtsr_xtrn_id[(CASE WHEN a THEN 1 ELSE 2 END):(CASE WHEN b THEN -1 ELSE -2 END)],
                                     '_-', '  '), ' ')[-1], '') AS cust_nbr_eid,
       CASE WHEN advtsr_nm LIKE '%&&%' THEN error('names with && need a hand-written expectation') END AS cust_nbr_anm
FROM cut
