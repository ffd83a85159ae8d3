-- include linear_household_ids AS lin
WITH l AS (
  SELECT sbsc_guid_key, list_sort(list(DISTINCT bgid)) AS ids FROM lin GROUP BY sbsc_guid_key
), s AS (
  SELECT sbsc_guid_key, list_sort(list(DISTINCT coalesce(blockgraph_id, '-1'))) AS ids
  FROM household_link WHERE curr_flg = 'Y' GROUP BY sbsc_guid_key
)
SELECT coalesce(l.sbsc_guid_key, s.sbsc_guid_key) AS sbsc_guid_key,
       coalesce(l.ids, []::VARCHAR[]) AS linear_ids,
       coalesce(s.ids, []::VARCHAR[]) AS streaming_ids,
       CASE WHEN s.ids IS NULL THEN 'linear_only' WHEN l.ids IS NULL THEN 'streaming_only' ELSE 'different' END AS kind
FROM l FULL OUTER JOIN s ON l.sbsc_guid_key = s.sbsc_guid_key
WHERE l.ids IS NULL OR s.ids IS NULL OR l.ids <> s.ids
