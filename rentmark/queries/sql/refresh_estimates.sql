-- The all-analog estimates of history and deliveries together.
-- uses: estimate_mean_all over history_and_arrivals
SELECT *, CASE
    WHEN NOT EXISTS (FROM analog_pairs WHERE a_offer_id = estimates.a_offer_id AND a_target = a_price) THEN 'inserted'
    WHEN EXISTS (FROM pair_arrivals WHERE a_offer_id = estimates.a_offer_id AND a_target = a_price) THEN 'updated'
    ELSE 'unchanged'
END AS merge_status
FROM estimate_mean_all estimates
