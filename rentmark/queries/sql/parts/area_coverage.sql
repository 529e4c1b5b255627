-- Objects covered per split and area tolerance.
-- uses: splits, split_pairs
SELECT split, range::INT AS max_area_diff, count(DISTINCT a_offer_id) AS n_objects,
    count(DISTINCT a_offer_id) FILTER (area_total_diff <= range) AS n_covered,
    100 * n_covered / nullif(n_objects, 0) AS coverage
FROM splits LEFT JOIN split_pairs USING (split), range(0, 100, 2)
GROUP BY split, range
