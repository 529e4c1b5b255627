-- Listings with more than one price.
-- uses: sightings
SELECT offer_id, count(DISTINCT price) AS n_prices,
    count(DISTINCT price) FILTER (origin = 'object') AS n_object_prices,
    count(DISTINCT price) FILTER (origin = 'analog') AS n_analog_prices,
    min(price) AS min_price, max(price) AS max_price
FROM sightings
GROUP BY offer_id
HAVING n_prices > 1
