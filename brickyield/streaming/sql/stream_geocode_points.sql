-- uses: decoded_replies, geocode_points
WITH tries AS (
    SELECT point_id, count(*) AS attempts, count(*) FILTER (basis = 'unusable') AS failures
    FROM decoded_replies
    GROUP BY point_id
)
SELECT point_id, latitude, longitude, attempts, failures, response_id, address, neighborhood
FROM geocode_points
JOIN tries USING (point_id)
