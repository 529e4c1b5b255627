-- Matches whose price gap is outside the fences.
-- uses: loaded_pairs, population_fences
SELECT a_offer_id, b_offer_id, a_price, b_price, price_diff, count(*) AS n_rows
FROM loaded_pairs
JOIN population_fences ON population = 'gap' AND price_diff NOT BETWEEN low_fence AND high_fence
GROUP BY ALL
