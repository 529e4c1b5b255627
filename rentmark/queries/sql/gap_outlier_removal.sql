-- Size and baseline error of the pairs before and after removing outlying gaps.
-- uses: loaded_pairs, population_fences
WITH names AS (
    SELECT unnest(['before', 'removed', 'after']) AS subset
), kept AS (
    SELECT subset, loaded_pairs.*
    FROM names, loaded_pairs, population_fences
    WHERE population = 'gap' AND subset IN (
        'before', CASE WHEN price_diff NOT BETWEEN low_fence AND high_fence THEN 'removed' ELSE 'after' END
    )
), errors AS (
    SELECT subset, 100 * abs((a_price - avg(b_price)) / nullif(a_price, 0)) AS error
    FROM kept
    GROUP BY subset, a_offer_id, a_price
), scores AS (
    SELECT subset, count(error) AS n_scored, avg(error) AS mape
    FROM names LEFT JOIN errors USING (subset)
    GROUP BY subset
)
SELECT subset, count(a_offer_id) AS n_rows, count(DISTINCT a_offer_id) AS n_objects,
    abs(avg(a_price - b_price)) AS abs_mean_gap, n_scored, mape
FROM scores LEFT JOIN kept USING (subset)
GROUP BY subset, n_scored, mape
