-- uses: address_parts
WITH readings AS (
    SELECT unit_id,
           unnest(['swapped', 'lost_decimal_point', 'lost_decimal_point', 'lost_decimal_point'])
               AS slip,
           unnest([longitude, latitude / 1e6, latitude, latitude / 1e6]) AS north,
           unnest([latitude, longitude, longitude / 1e6, longitude / 1e6]) AS east
    FROM listings
    ANTI JOIN addresses USING (latitude, longitude)
)
SELECT unit_id, place_id, slip, latitude, longitude, neighborhood
FROM readings
JOIN addresses ON latitude = north AND longitude = east
JOIN address_parts USING (place_id)
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY place_id, slip) = 1
