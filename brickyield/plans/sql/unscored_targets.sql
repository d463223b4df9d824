-- uses: matched_listings, matched_targets
SELECT unit_id,
       CASE WHEN count(place_id) = 0 THEN 'no_address'
            WHEN count(neighborhood) = 0 THEN 'no_neighborhood'
            ELSE 'unseen_neighborhood' END AS reason,
       targets.value
FROM targets
LEFT JOIN matched_targets USING (unit_id)
LEFT JOIN (SELECT DISTINCT neighborhood, true AS seen FROM matched_listings) USING (neighborhood)
GROUP BY unit_id, targets.value
HAVING count(seen) = 0
