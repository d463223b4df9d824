-- uses: matched_listings, matched_targets
SELECT 'listings' AS source, unit_id, place_id, neighborhood,
       rooms, garages, useful_area, interior_quality, value, time_on_market, sold
FROM matched_listings
UNION ALL
SELECT 'targets', unit_id, place_id, neighborhood,
       rooms, garages, useful_area, interior_quality, value, NULL, NULL
FROM matched_targets
