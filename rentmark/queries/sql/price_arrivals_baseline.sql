-- The median rent of each arriving object's eight closest analogs.
-- uses: imputed_flats, fill_values
WITH kept AS (
    SELECT a_offer_id, a.offer_id IS NOT NULL AS is_known, b_price
    FROM fill_values usual, pair_arrivals
    LEFT JOIN imputed_flats a ON a.offer_id = a_offer_id
    LEFT JOIN imputed_flats b ON b.offer_id = b_offer_id
    WHERE b_price IS NOT NULL
    QUALIFY 8 >= row_number() OVER (
        PARTITION BY a_offer_id
        ORDER BY
            abs(coalesce(a_quality_class_id, a.quality_class_id, usual.quality_class_id)
                - coalesce(b_quality_class_id, b.quality_class_id, usual.quality_class_id)),
            abs(a_area_total - b_area_total), b_offer_id, b_valid_from, b_price
    )
)
SELECT a_offer_id, is_known, count(*) AS n_analogs, median(b_price) AS target_price FROM kept GROUP BY ALL
