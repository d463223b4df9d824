WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY unit_id ORDER BY updated_at, update_id) AS earlier
    FROM (SELECT DISTINCT * FROM listing_updates WHERE NOT withdrawn AND value > 0)
)
SELECT unit_id, count(*) FILTER (value < earlier) AS cuts,
       max((earlier - value) / earlier) AS deepest_cut,
       first(value ORDER BY updated_at, update_id) AS opening_value,
       last(value ORDER BY updated_at, update_id) AS closing_value
FROM steps
GROUP BY unit_id
HAVING cuts > 0
