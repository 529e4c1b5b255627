-- The 15 train objects whose closest analog is farthest in area.
-- uses: split_pairs
SELECT row_number() OVER (ORDER BY min(area_total_diff) DESC, a_offer_id)::INT AS place, a_offer_id,
    min(area_total_diff) AS min_area_diff
FROM split_pairs
WHERE split = 'train' AND area_total_diff IS NOT NULL
GROUP BY a_offer_id
QUALIFY place <= 15
