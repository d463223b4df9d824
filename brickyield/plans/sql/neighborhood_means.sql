-- uses: matched_listings, group_rare_by_count
SELECT neighborhood_group, count(*) AS listings, avg(least(rooms, 5)) AS group_rooms,
       avg(least(garages, 5)) AS group_garages, avg(least(useful_area, 400)) AS group_area,
       avg(value) AS group_value, avg(time_on_market) AS group_days
FROM matched_listings
JOIN group_rare_by_count USING (unit_id, place_id)
GROUP BY neighborhood_group
