-- uses: prepare_inputs, group_rare_by_count, neighborhood_means
SELECT source, unit_id, place_id, neighborhood_group,
       least(rooms, 5) AS rooms, least(garages, 5) AS garages,
       least(useful_area, 400) AS useful_area, interior_quality, value, time_on_market, sold,
       group_rooms, group_garages, group_area, group_value, group_days
FROM prepare_inputs
JOIN (SELECT DISTINCT neighborhood, neighborhood_group FROM group_rare_by_count)
    USING (neighborhood)
JOIN neighborhood_means USING (neighborhood_group)
