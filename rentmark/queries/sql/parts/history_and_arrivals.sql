-- The raw rows of the history and of all deliveries.
SELECT * FROM analog_pairs
UNION ALL
SELECT * EXCLUDE (delivered_at) FROM pair_arrivals
