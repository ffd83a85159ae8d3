SELECT DISTINCT s.sbsc_guid_key, coalesce(h.blockgraph_id, '-1') AS bgid
FROM subscriber s JOIN household_link h ON h.sia_id = s.sia_id
WHERE s.sia_id IS NOT NULL AND h.curr_flg = 'Y'
