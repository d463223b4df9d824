-- uses: address_parts
WITH repeated AS (
    SELECT latitude, longitude, count(*) AS address_rows,
           count(DISTINCT neighborhood) AS neighborhoods
    FROM addresses
    JOIN address_parts USING (place_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY latitude, longitude
    HAVING count(*) > 1
)
SELECT latitude, longitude, address_rows, neighborhoods, count(unit_id) AS listings,
       count(unit_id) * (address_rows - 1) AS extra_rows
FROM repeated
LEFT JOIN listings USING (latitude, longitude)
GROUP BY latitude, longitude, address_rows, neighborhoods
