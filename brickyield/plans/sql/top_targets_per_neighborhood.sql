-- uses: matched_targets
WITH candidates AS (
    SELECT neighborhood, unit_id, value AS cost,
           if(estimated_days > 0, (point_estimate - value) / estimated_days, NULL) AS profit_per_day
    FROM matched_targets
    JOIN appraisals USING (unit_id)
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY place_id) = 1
)
SELECT neighborhood,
       row_number() OVER (PARTITION BY neighborhood ORDER BY profit_per_day DESC, unit_id)::INTEGER
           AS shortlist_rank,
       unit_id, cost, profit_per_day
FROM candidates
WHERE neighborhood IS NOT NULL AND cost > 0 AND profit_per_day > 0
QUALIFY shortlist_rank <= 10
