-- Train estimates whose error is outside the fences.
-- uses: train_errors, population_fences
SELECT a_offer_id, a_price, target_price, pct_error, low_fence, high_fence
FROM train_errors
JOIN population_fences ON population = 'error' AND pct_error NOT BETWEEN low_fence AND high_fence
