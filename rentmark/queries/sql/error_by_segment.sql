-- The nearest-area error per region, room count and month.
-- uses: estimate_nearest_area, canonical_flats
SELECT segment_by, segment, count(*) AS n_scored, avg(pct_error) AS mape, median(pct_error) AS median_error
FROM (
    SELECT pct_error, unnest(['region', 'rooms', 'month']) AS segment_by,
        unnest([region, rooms::VARCHAR, strftime(seen_at, '%Y-%m')]) AS segment
    FROM estimate_nearest_area JOIN canonical_flats ON offer_id = a_offer_id
    WHERE pct_error IS NOT NULL
)
GROUP BY ALL
