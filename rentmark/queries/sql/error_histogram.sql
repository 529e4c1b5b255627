-- Train errors in 50 bins from 0 to 300.
-- uses: train_errors
SELECT range::INT AS bin_no, range * 6e0 AS bin_low, range * 6e0 + 6 AS bin_high, count(error) AS n_estimates
FROM range(50)
LEFT JOIN (SELECT round(pct_error, 6) AS error FROM train_errors)
    ON error >= range * 6 AND (error < range * 6 + 6 OR range = 49 AND error = 300)
GROUP BY range
