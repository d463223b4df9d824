SELECT unit_id, point_estimate, useful_area, point_estimate / nullif(useful_area, 0) AS price_per_m2
FROM listings
LEFT JOIN appraisals USING (unit_id)
