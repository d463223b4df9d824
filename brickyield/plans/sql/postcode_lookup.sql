-- uses: matched_listings
SELECT unit_id, place_id, address,
       rooms, garages, useful_area, interior_quality, value, time_on_market, sold
FROM matched_listings
WHERE postcode = '00417-220'
