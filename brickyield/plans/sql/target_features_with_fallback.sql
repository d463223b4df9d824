-- uses: matched_targets, group_rare_by_count, neighborhood_means
WITH grouped AS (
    SELECT * REPLACE (coalesce(neighborhood_group, 'outros') AS neighborhood_group),
           mapping.neighborhood_group IS NULL AS fallback
    FROM matched_targets
    LEFT JOIN (SELECT DISTINCT neighborhood, neighborhood_group FROM group_rare_by_count) AS mapping
        USING (neighborhood)
)
SELECT unit_id, place_id, neighborhood_group, fallback,
       least(rooms, 5) AS rooms, least(garages, 5) AS garages,
       least(useful_area, 400) AS useful_area, interior_quality, value,
       group_rooms, group_garages, group_area, group_value, group_days
FROM grouped
LEFT JOIN neighborhood_means USING (neighborhood_group)
