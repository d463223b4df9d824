-- uses: matched_listings, group_rare_by_share
WITH labelled AS (
    SELECT unit_id, place_id, label,
           (SELECT list(DISTINCT label ORDER BY label) FROM group_rare_by_share) AS vocabulary
    FROM matched_listings
    LEFT JOIN group_rare_by_share USING (neighborhood)
)
SELECT unit_id, place_id, label,
       [if(word = label, 1, 0) FOR word IN coalesce(vocabulary, [])] AS indicators
FROM labelled
