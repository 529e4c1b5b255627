-- Train error for each number of nearest analogs, in five studies.
-- uses: split_pairs
WITH grid AS (
    SELECT study, unnest(generate_series(1, if(study = 'quality', 25, 20)))::INT AS analogs_num
    FROM (SELECT unnest(['area', 'repair', 'repair_median', 'quality_class', 'quality']) AS study)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY study, a_offer_id
        ORDER BY
            CASE study WHEN 'area' THEN 0 WHEN 'quality_class' THEN quality_class_id_diff
                WHEN 'quality' THEN quality_diff ELSE repair_class_id_diff END,
            area_total_diff, b_offer_id, b_valid_from, b_price, a_price
    ) AS place
    FROM split_pairs, (SELECT DISTINCT study FROM grid)
    WHERE split = 'train'
), errors AS (
    SELECT study, analogs_num, if(study = 'repair_median', median(b_price), avg(b_price)) AS estimate,
        100 * abs((a_price - estimate) / nullif(a_price, 0)) AS error
    FROM grid JOIN ranked USING (study)
    WHERE place <= analogs_num
    GROUP BY study, analogs_num, a_offer_id, a_price
)
SELECT study, analogs_num, count(error) AS n_scored, avg(error) AS mape,
    mape IS NOT NULL AND row_number() OVER (PARTITION BY study ORDER BY round(mape, 6), analogs_num) = 1 AS is_best
FROM grid LEFT JOIN errors USING (study, analogs_num)
GROUP BY study, analogs_num
