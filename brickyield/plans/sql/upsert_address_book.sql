-- uses: latest_answers
WITH known AS (
    SELECT *
    FROM addresses
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY place_id) = 1
), answered AS (
    SELECT *
    FROM gps_points
    JOIN latest_answers USING (point_id)
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT latitude, longitude, place_id,
       if(response_id IS NULL, known.address, answered.address) AS address,
       if(response_id IS NULL, geocoded_neighborhood, neighborhood) AS geocoded_neighborhood,
       CASE WHEN response_id IS NULL THEN 'kept'
            WHEN place_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM known
FULL JOIN answered USING (latitude, longitude)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
