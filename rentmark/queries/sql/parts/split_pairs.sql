-- The unfilled pairs with their object's split.
-- uses: loaded_pairs, chronological_split
SELECT loaded_pairs.*, split, first_seen FROM loaded_pairs JOIN chronological_split USING (a_offer_id)
