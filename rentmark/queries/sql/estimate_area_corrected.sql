-- The mean of the eight analog rents least corrected by the area ratio.
-- uses: loaded_pairs
WITH kept AS (
    SELECT *, a_area_total / nullif(b_area_total, 0) AS coefficient
    FROM loaded_pairs
    WHERE coefficient IS NOT NULL
    QUALIFY 8 >= row_number() OVER (
        PARTITION BY a_offer_id
        ORDER BY abs(coefficient - 1), b_offer_id, b_valid_from, b_price, a_price, coefficient
    )
)
SELECT a_offer_id, a_price, count(b_price) AS n_analogs, avg(coefficient * b_price) AS target_price,
    avg(coefficient) AS mean_correction_coeff
FROM kept
WHERE a_price IS NOT NULL
GROUP BY a_offer_id, a_price
