-- uses: latest_answers
SELECT point_id, latitude, longitude,
       response_id, address, neighborhood, matched_latitude, matched_longitude
FROM gps_points
LEFT JOIN latest_answers USING (point_id)
