WITH members AS (
    SELECT 'all' AS population, * FROM listings
    UNION ALL
    SELECT 'sold', * FROM listings WHERE sold = 1
), overall AS (
    SELECT population, avg(value) AS overall_value, avg(time_on_market) AS overall_days
    FROM members
    GROUP BY population
), grades AS (
    SELECT population, interior_quality, count(*) AS listings,
           avg(value) AS mean_value, avg(time_on_market) AS mean_days
    FROM members
    WHERE interior_quality IS NOT NULL
    GROUP BY population, interior_quality
)
SELECT *, (mean_value - overall_value) / nullif(overall_value, 0) AS value_lift,
       (mean_days - overall_days) / nullif(overall_days, 0) AS days_lift
FROM grades
JOIN overall USING (population)
