SELECT unit_id, sold, price_error,
       CASE sold WHEN 1 THEN (abs(e) - e) / 2 WHEN 0 THEN (abs(e) + e) / 2 ELSE e END AS days_error
FROM (
    SELECT unit_id, sold, abs(value - point_estimate) / nullif(abs(value), 0) AS price_error,
           (time_on_market - estimated_days) / nullif(abs(time_on_market), 0) AS e
    FROM listings
    JOIN appraisals USING (unit_id)
)
