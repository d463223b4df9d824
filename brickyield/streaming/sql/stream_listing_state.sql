-- uses: newest_updates
SELECT unit_id, updates, update_id,
       CASE WHEN withdrawn THEN 'withdrawn'
            WHEN sold = 1 THEN 'sold'
            WHEN sold = 0 THEN 'on_market'
            ELSE 'unknown' END AS status,
       value, time_on_market
FROM newest_updates
JOIN (SELECT unit_id, count(DISTINCT update_id) AS updates FROM listing_updates GROUP BY unit_id)
    USING (unit_id)
