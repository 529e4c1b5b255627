-- Train error with each object's first analogs in file order.
-- uses: split_pairs over extract_pairs
WITH grid AS (
    SELECT range::INT AS analogs_num FROM range(1, 21)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY a_offer_id ORDER BY file_id, line_no) AS place
    FROM split_pairs
    WHERE split = 'train'
), errors AS (
    SELECT analogs_num, 100 * abs((a_price - avg(b_price)) / nullif(a_price, 0)) AS error
    FROM grid JOIN ranked ON place <= analogs_num
    GROUP BY analogs_num, a_offer_id, a_price
)
SELECT analogs_num, count(error) AS n_scored, avg(error) AS mape
FROM grid LEFT JOIN errors USING (analogs_num)
GROUP BY ALL
