-- uses: matched_listings
SELECT unit_id, place_id, neighborhood, geocoded_neighborhood
FROM matched_listings
WHERE coalesce(
    regexp_replace(neighborhood, '[\t-\r\x{85}\p{Z}]+$', '')
        <> regexp_replace(geocoded_neighborhood, '[\t-\r\x{85}\p{Z}]+$', ''),
    true)
