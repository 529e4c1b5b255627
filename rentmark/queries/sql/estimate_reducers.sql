-- Five reductions of the rents of all analogs.
-- uses: loaded_pairs
WITH sorted AS (
    SELECT a_offer_id, a_price, list(b_price ORDER BY b_price) AS prices, count(b_price) AS n
    FROM loaded_pairs
    WHERE a_price IS NOT NULL
    GROUP BY a_offer_id, a_price
)
SELECT *, 100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM (
    SELECT a_offer_id, a_price, unnest(['mean', 'median', 'min', 'max', 'trimmed_mean']) AS reducer,
        unnest([
            list_avg(prices), list_median(prices), list_min(prices), list_max(prices),
            list_avg(prices[n // 10 + 1 : n - n // 10])
        ]) AS target_price
    FROM sorted
)
