-- Rows, late rows and mean rents of the arrivals per day.
SELECT a_actual_dt::DATE AS valued_on, count(*) AS n_rows,
    count(*) FILTER (delivered_at > a_actual_dt + INTERVAL 72 HOURS) AS n_late,
    avg(a_target) AS mean_object_price, avg(b_price) AS mean_analog_price
FROM pair_arrivals
WHERE a_actual_dt IS NOT NULL
GROUP BY ALL
