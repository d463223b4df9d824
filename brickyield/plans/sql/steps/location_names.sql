-- The three location names of each matched listing row.
-- uses: matched_listings
SELECT 'postcode' AS field, postcode AS name FROM matched_listings
UNION ALL SELECT 'neighborhood', neighborhood FROM matched_listings
UNION ALL SELECT 'street', street FROM matched_listings
