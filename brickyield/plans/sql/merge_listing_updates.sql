-- uses: newest_updates
SELECT *, 'kept' AS outcome
FROM listings
ANTI JOIN newest_updates USING (unit_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, withdrawn),
       if(unit_id IN (SELECT unit_id FROM listings), 'updated', 'inserted')
FROM newest_updates
WHERE NOT withdrawn
