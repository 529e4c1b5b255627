-- The unique flats of history and deliveries together.
-- uses: canonical_flats over history_and_arrivals
SELECT * FROM canonical_flats
