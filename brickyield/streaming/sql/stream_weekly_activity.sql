-- uses: address_parts
WITH placed AS (
    SELECT *
    FROM listing_updates
    JOIN addresses USING (latitude, longitude)
    JOIN address_parts USING (place_id)
    WHERE NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY place_id) = 1
)
SELECT neighborhood, date_trunc('week', updated_at)::DATE AS week_start, count(*) AS updates,
       count(*) FILTER (sold = 1) AS sold_updates, avg(value) AS mean_value
FROM placed
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood, week_start
