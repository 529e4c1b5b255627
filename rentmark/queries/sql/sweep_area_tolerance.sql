-- Train coverage and error for each area tolerance.
-- uses: area_coverage, split_pairs
WITH errors AS (
    SELECT split, range AS max_area_diff, 100 * abs((a_price - avg(b_price)) / nullif(a_price, 0)) AS error
    FROM split_pairs JOIN range(0, 100, 2) ON area_total_diff <= range
    GROUP BY split, range, a_offer_id, a_price
)
SELECT area_coverage.max_area_diff, n_covered, coverage, count(error) AS n_scored, avg(error) AS mape,
    mape IS NOT NULL AND row_number() OVER (ORDER BY round(mape, 6), area_coverage.max_area_diff) = 1 AS is_best
FROM area_coverage LEFT JOIN errors USING (split, max_area_diff)
WHERE split = 'train'
GROUP BY area_coverage.max_area_diff, n_covered, coverage
