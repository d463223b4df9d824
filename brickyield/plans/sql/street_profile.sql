-- Ranks rest on decimal sums, so that equal means tie.
-- uses: matched_listings
WITH grouped AS (
    SELECT *, if(count(sold) OVER (PARTITION BY street) > 50, street, 'outros') AS street_group
    FROM matched_listings
    WHERE neighborhood IS NOT NULL
)
SELECT street_group, count(sold) AS listings,
       avg(rooms) AS mean_rooms, avg(garages) AS mean_garages, avg(useful_area) AS mean_area,
       avg(interior_quality) AS mean_quality,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       avg(time_on_market) AS mean_days, stddev_samp(time_on_market) AS std_days,
       row_number() OVER (
           ORDER BY sum(value::DECIMAL(38, 6))::DOUBLE / count(value) NULLS LAST,
                    street_group) AS price_rank
FROM grouped
GROUP BY street_group
