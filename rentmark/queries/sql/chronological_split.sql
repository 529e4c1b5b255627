-- The objects in order of first valuation, split 80/10/10.
SELECT a_offer_id, first_seen, place,
    CASE WHEN place <= n * 8 // 10 THEN 'train' WHEN place <= n * 8 // 10 + n // 10 THEN 'val' ELSE 'test' END AS split,
    n_rows
FROM (
    SELECT a_offer_id, min(a_actual_dt) AS first_seen, count(*) AS n_rows,
        row_number() OVER (ORDER BY min(a_actual_dt) NULLS LAST, a_offer_id) AS place, count(*) OVER () AS n
    FROM analog_pairs
    GROUP BY a_offer_id
)
