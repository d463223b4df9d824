-- uses: matched_listings
WITH means AS (
    SELECT neighborhood, avg(point_estimate / useful_area) AS mean_price_per_m2
    FROM matched_listings
    JOIN appraisals USING (unit_id)
    WHERE neighborhood IS NOT NULL AND point_estimate IS NOT NULL AND useful_area <> 0
    GROUP BY neighborhood
), positions AS (
    SELECT sorted, unnest(range(1, 10)) * (len(sorted) - 1) AS tenths
    FROM (SELECT list(mean_price_per_m2 ORDER BY mean_price_per_m2) AS sorted FROM means)
), edges AS (
    SELECT sorted[tenths // 10 + 1] AS below, sorted[(tenths + 9) // 10 + 1] AS above,
           below + (above - below) * (tenths % 10) / 10 AS edge
    FROM positions
)
SELECT *, (SELECT count(*) FROM edges WHERE edge < mean_price_per_m2)::INTEGER AS tier
FROM means
