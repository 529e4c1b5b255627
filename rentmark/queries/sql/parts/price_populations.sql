-- Listing prices, price gaps and baseline errors, as values of named populations.
-- uses: sightings, loaded_pairs, train_errors
SELECT DISTINCT origin || 's' AS population, offer_id, price AS value FROM sightings
UNION ALL
SELECT DISTINCT 'all', offer_id, price FROM sightings
UNION ALL
SELECT 'gap', NULL, price_diff FROM loaded_pairs
UNION ALL
SELECT 'error', a_offer_id, pct_error FROM train_errors
