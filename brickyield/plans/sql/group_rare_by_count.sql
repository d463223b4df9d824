-- uses: matched_listings
SELECT unit_id, place_id, neighborhood,
       count(sold) OVER (PARTITION BY neighborhood) AS neighborhood_count,
       if(neighborhood_count > 50, neighborhood, 'outros') AS neighborhood_group
FROM matched_listings
WHERE neighborhood IS NOT NULL
