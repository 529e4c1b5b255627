-- Each study's best setting on train, with its test error.
-- uses: filled_pairs
WITH studies(study, settings) AS (
    VALUES ('all', [NULL]), ('tolerance', range(0, 100, 2)), ('unsorted', range(1, 21)), ('area', range(1, 21)),
        ('quality_class', range(1, 21)), ('quality', range(1, 26))
), ranked AS (
    SELECT study, split, a_offer_id, a_price, b_price, area_total_diff, row_number() OVER (
        PARTITION BY study, a_offer_id
        ORDER BY CASE study WHEN 'quality_class' THEN quality_class_id_diff WHEN 'quality' THEN quality_diff END,
            CASE WHEN study <> 'unsorted' THEN area_total_diff END, b_offer_id, b_valid_from, b_price, a_price
    ) AS place
    FROM studies, filled_pairs
), errors AS (
    SELECT study, value, split, 100 * abs((a_price - avg(b_price)) / nullif(a_price, 0)) AS error
    FROM ranked JOIN (SELECT study, unnest(settings)::INT AS value FROM studies) USING (study)
    WHERE CASE study WHEN 'all' THEN true WHEN 'tolerance' THEN area_total_diff <= value ELSE place <= value END
    GROUP BY study, value, split, a_offer_id, a_price
), best AS (
    SELECT study, value, avg(error) FILTER (split = 'train') AS train_mape,
        avg(error) FILTER (split = 'test') AS test_mape, count(error) FILTER (split = 'test') AS n
    FROM errors
    GROUP BY study, value
    HAVING train_mape IS NOT NULL OR study = 'all'
    QUALIFY row_number() OVER (PARTITION BY study ORDER BY round(train_mape, 6), value) = 1
)
SELECT study, value AS best_value, train_mape, test_mape, coalesce(n, 0) AS n_test_scored
FROM studies LEFT JOIN best USING (study)
