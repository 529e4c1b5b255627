-- Every distinct state of a listing.
-- uses: sightings
SELECT DISTINCT * EXCLUDE (origin, seen_at, valid_to) FROM sightings
