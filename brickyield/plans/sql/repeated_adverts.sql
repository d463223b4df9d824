SELECT min(unit_id) AS first_unit_id, count(*) AS copies, * EXCLUDE (unit_id)
FROM listings
GROUP BY ALL
HAVING count(*) > 1
