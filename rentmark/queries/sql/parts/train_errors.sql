-- The scored all-analog estimates of train objects.
-- uses: estimate_mean_all, chronological_split
SELECT estimate_mean_all.*
FROM estimate_mean_all JOIN chronological_split USING (a_offer_id)
WHERE split = 'train' AND pct_error IS NOT NULL
