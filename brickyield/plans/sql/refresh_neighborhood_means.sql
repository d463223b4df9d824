-- uses: merge_listing_updates, address_parts
WITH grouped AS (
    SELECT *, if(count(sold) OVER (PARTITION BY neighborhood) > 50, neighborhood, 'outros')
              AS neighborhood_group
    FROM merge_listing_updates
    JOIN addresses USING (latitude, longitude)
    JOIN address_parts USING (place_id)
    WHERE neighborhood IS NOT NULL
)
SELECT neighborhood_group, count(*) AS listings, avg(least(rooms, 5)) AS group_rooms,
       avg(least(garages, 5)) AS group_garages, avg(least(useful_area, 400)) AS group_area,
       avg(value) AS group_value, avg(time_on_market) AS group_days
FROM grouped
GROUP BY neighborhood_group
