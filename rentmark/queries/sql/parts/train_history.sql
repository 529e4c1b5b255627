-- The raw rows of the train objects.
-- uses: chronological_split
SELECT analog_pairs.* FROM analog_pairs JOIN chronological_split USING (a_offer_id) WHERE split = 'train'
