-- The gaps that each fill policy closes and leaves, and the baseline's error under it.
-- uses: splits, split_pairs, flat_cells, policy_fill_values
WITH plainly_filled AS (
    SELECT policy_name, flat_id, attribute_name, method, fill_number,
        if(method = 'ratio', number, coalesce(number, fill_number)) AS value,
        text IS NOT NULL OR fill_text IS NOT NULL OR value IS NOT NULL AS has_value
    FROM (SELECT * FROM flat_cells, (SELECT DISTINCT policy_name FROM fill_policies))
    LEFT JOIN policy_fill_values USING (policy_name, attribute_name)
), flats AS (
    SELECT *, wall IS NOT NULL AND count(share) OVER (PARTITION BY policy_name, wall) > 0 AS has_group_value
    FROM (
        SELECT policy_name, flat_id,
            max(value) FILTER (attribute_name = 'price') AS price,
            max(value) FILTER (attribute_name = 'area_total') AS area_total,
            max(value) FILTER (attribute_name = 'quality_class_id') AS quality_class_id,
            max(value) FILTER (attribute_name = 'wall_material_fillna_sim_low') AS wall,
            max(value) FILTER (attribute_name = 'is_apartment_mean') AS share,
            bool_or(attribute_name = 'quality_class_id' AND method NOT IN ('delete', 'invalid')) AS keeps_class
        FROM plainly_filled
        GROUP BY ALL
    )
), kept AS (
    SELECT policy_name, flat_id, attribute_name, has_value OR CASE method
        WHEN 'ratio' THEN area_total * fill_number IS NOT NULL WHEN 'group' THEN has_group_value ELSE false
    END AS in_flat
    FROM plainly_filled JOIN flats USING (policy_name, flat_id)
    WHERE attribute_name IN ('offer_id', 'price', 'area_total') OR method NOT IN ('delete', 'invalid')
), nulls AS (
    SELECT split, if(starts_with(name, 'a_'), object_id, analog_id) AS flat_id, name[3:] AS attribute_name
    FROM (SELECT split, a_offer_id AS object_id, b_offer_id AS analog_id, COLUMNS('^[ab]_') IS NULL FROM split_pairs)
        UNPIVOT (is_null FOR name IN (COLUMNS('^[ab]_')))
    WHERE is_null
), gaps AS (
    SELECT policy_name, split, count(*) FILTER (in_flat) AS n_filled, count(*) FILTER (NOT in_flat) AS n_still_null
    FROM nulls JOIN kept USING (flat_id, attribute_name)
    GROUP BY ALL
), nearest AS (
    SELECT a.policy_name, split, a_offer_id, coalesce(a_price, a.price) AS own, coalesce(b_price, b.price) AS asked
    FROM split_pairs
    JOIN flats a ON a.flat_id = a_offer_id
    JOIN flats b ON b.flat_id = b_offer_id AND b.policy_name = a.policy_name
    QUALIFY row_number() OVER (
        PARTITION BY a.policy_name, a_offer_id
        ORDER BY
            CASE WHEN a.keeps_class THEN abs(
                coalesce(a_quality_class_id, a.quality_class_id) - coalesce(b_quality_class_id, b.quality_class_id)
            ) END,
            abs(coalesce(a_area_total, a.area_total) - coalesce(b_area_total, b.area_total)),
            b_offer_id, b_valid_from, asked, own
    ) <= 3
), errors AS (
    SELECT policy_name, split, count(error) AS n_scored, avg(error) AS mape
    FROM (
        SELECT policy_name, split, 100 * abs((own - avg(asked)) / nullif(own, 0)) AS error
        FROM nearest
        GROUP BY policy_name, split, a_offer_id, own
    )
    GROUP BY ALL
), sizes AS (
    SELECT policy_name, (3 + count(*) FILTER (
        method NOT IN ('delete', 'invalid') AND attribute_name NOT IN ('offer_id', 'price', 'area_total')
    ))::INT AS n_attributes
    FROM policy_fill_values
    GROUP BY policy_name
)
SELECT policy_name, split, n_attributes, coalesce(n_filled, 0) AS n_filled, coalesce(n_still_null, 0) AS n_still_null,
    coalesce(n_scored, 0) AS n_scored, mape
FROM (SELECT * FROM sizes, splits)
LEFT JOIN gaps USING (policy_name, split)
LEFT JOIN errors USING (policy_name, split)
