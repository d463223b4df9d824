-- Each target once per address at its coordinates.
-- uses: address_parts
SELECT targets.*, place_id, neighborhood
FROM targets
JOIN addresses USING (latitude, longitude)
JOIN address_parts USING (place_id)
