-- Size, time span and possible leaks of each split.
-- uses: splits, split_pairs
SELECT split, count(a_offer_id) AS n_rows,
    count(DISTINCT a_offer_id) AS n_objects, count(DISTINCT b_offer_id) AS n_analogs,
    min(first_seen) AS first_seen_min, max(first_seen) AS first_seen_max,
    count(*) FILTER (b_valid_from > a_actual_dt) AS n_future_rows,
    count(DISTINCT a_offer_id) FILTER (a_offer_id IN (SELECT b_offer_id FROM split_pairs WHERE split = 'train'))
        AS n_train_analog_objects
FROM splits LEFT JOIN split_pairs USING (split)
GROUP BY split
