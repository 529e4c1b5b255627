-- The distinct prices of each listing.
-- uses: sightings
SELECT offer_id, price, bool_or(origin = 'object') AS as_object, bool_or(origin = 'analog') AS as_analog
FROM sightings
WHERE price IS NOT NULL
GROUP BY offer_id, price
