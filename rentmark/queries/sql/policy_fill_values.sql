-- Each policy entry's method and fill value.
-- uses: flat_cells, attribute_modes, fill_values
WITH known AS (
    SELECT attribute_name, kind, count(*) - count(text) AS n_missing, avg(number) AS mean, median(number) AS middle
    FROM flat_cells
    GROUP BY ALL
), resolved AS (
    SELECT *, CASE
        WHEN kind IS NULL OR treatment IS NULL THEN 'invalid'
        WHEN treatment IN ('delete', 'keep') THEN treatment
        WHEN attribute_name IN ('living_area', 'kitchen_area') THEN 'ratio'
        WHEN attribute_name = 'is_apartment_mean' AND treatment IN ('mean', 'median', 'mode') THEN 'group'
        WHEN treatment IN ('mean', 'median') THEN if(kind IN ('VARCHAR', 'BOOLEAN'), 'invalid', treatment)
        WHEN treatment = 'mode' THEN 'mode'
        WHEN kind = 'VARCHAR' THEN 'constant'
        WHEN kind = 'BOOLEAN' THEN if(treatment IN ('True', 'False'), 'constant', 'invalid')
        ELSE if(regexp_full_match(treatment, '[+-]?(\d+\.?\d*|\.\d+)'), 'constant', 'invalid')
    END AS method
    FROM fill_policies
    LEFT JOIN known USING (attribute_name)
)
SELECT policy_name, attribute_name, method,
    CASE
        WHEN kind = 'VARCHAR' THEN NULL
        WHEN method = 'mean' THEN mean
        WHEN method = 'median' THEN middle
        WHEN method = 'mode' THEN number
        WHEN method = 'ratio' AND attribute_name = 'living_area' THEN (SELECT living_area FROM fill_values)
        WHEN method = 'ratio' THEN (SELECT kitchen_area FROM fill_values)
        WHEN method = 'constant' THEN if(kind = 'BOOLEAN', (treatment = 'True')::DOUBLE, try_cast(treatment AS DOUBLE))
    END AS fill_number,
    if(kind = 'VARCHAR', CASE method WHEN 'mode' THEN text WHEN 'constant' THEN treatment END, NULL) AS fill_text,
    n_missing
FROM resolved
LEFT JOIN attribute_modes USING (attribute_name)
