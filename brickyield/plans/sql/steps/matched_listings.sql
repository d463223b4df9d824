-- Each listing once per address at its coordinates.
-- uses: address_parts
SELECT listings.*, place_id, address, geocoded_neighborhood, street, neighborhood, postcode
FROM listings
JOIN addresses USING (latitude, longitude)
JOIN address_parts USING (place_id)
