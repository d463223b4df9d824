-- uses: prepare_inputs, price_tiers, group_rare_by_share
WITH labelled AS (
    SELECT source, unit_id, place_id, coalesce(tier, if(source = 'targets', 5, NULL)) AS tier, label
    FROM prepare_inputs
    LEFT JOIN price_tiers USING (neighborhood)
    LEFT JOIN group_rare_by_share USING (neighborhood)
), shared AS (
    SELECT label AS word
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY label
    HAVING count(DISTINCT source) = 2
)
SELECT * EXCLUDE (vocabulary),
       [if(word = label, 1, 0) FOR word IN coalesce(vocabulary, [])] AS indicators
FROM (SELECT *, (SELECT list(word ORDER BY word) FROM shared) AS vocabulary FROM labelled)
