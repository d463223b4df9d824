-- uses: neighborhood_features
SELECT unit_id, place_id, neighborhood_group, count(*) OVER other_units AS others,
       avg(value) OVER other_units AS other_value,
       avg(time_on_market) OVER other_units AS other_days
FROM neighborhood_features
WHERE source = 'listings'
WINDOW other_units AS (
    PARTITION BY neighborhood_group ORDER BY unit_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
