-- uses: matched_listings
SELECT unit_id, place_id, address, geocoded_neighborhood, postcode, neighborhood, street,
       rooms, garages, useful_area, interior_quality, value, time_on_market, sold
FROM matched_listings
