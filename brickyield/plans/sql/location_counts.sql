-- uses: location_names
SELECT field, name, count(*) AS listings,
       rank() OVER (PARTITION BY field ORDER BY count(*) DESC) AS count_rank
FROM location_names
WHERE name IS NOT NULL
GROUP BY field, name
