-- The current flats, each compared with its row in the history.
-- uses: canonical_flats, current_flats
SELECT now.*, CASE
    WHEN start.offer_id IS NULL THEN 'inserted' WHEN now IS DISTINCT FROM start THEN 'updated' ELSE 'unchanged'
END AS merge_status
FROM current_flats now
LEFT JOIN canonical_flats start ON start.offer_id = now.offer_id
