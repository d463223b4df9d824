WITH units AS (
    SELECT latitude, longitude, true AS is_listing FROM listings
    UNION ALL
    SELECT latitude, longitude, false FROM targets
)
SELECT latitude, longitude,
       count(*) FILTER (is_listing) AS listings, count(*) FILTER (NOT is_listing) AS targets
FROM units
ANTI JOIN addresses USING (latitude, longitude)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY latitude, longitude
