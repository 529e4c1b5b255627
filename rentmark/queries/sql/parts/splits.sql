-- The names of the splits.
SELECT unnest(['train', 'val', 'test']) AS split
