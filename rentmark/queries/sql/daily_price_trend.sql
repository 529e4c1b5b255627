-- Daily mean prices with a normal 99 percent interval.
SELECT side, valued_on, count(*) AS n_values, avg(price) AS mean_price,
    mean_price - 2.5758293 * stddev_samp(price) / sqrt(n_values) AS ci_low,
    mean_price + 2.5758293 * stddev_samp(price) / sqrt(n_values) AS ci_high
FROM (
    SELECT 'object' AS side, a_actual_dt::DATE AS valued_on, a_target AS price FROM analog_pairs
    UNION ALL
    SELECT 'analog', a_actual_dt::DATE, b_price FROM analog_pairs
)
WHERE valued_on IS NOT NULL AND price IS NOT NULL
GROUP BY side, valued_on
