-- Ranks rest on decimal sums, so that equal means tie.
-- uses: matched_listings, group_rare_by_count
SELECT neighborhood_group, count(sold) AS listings,
       avg(rooms) AS mean_rooms, avg(garages) AS mean_garages, avg(useful_area) AS mean_area,
       avg(interior_quality) AS mean_quality,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       avg(time_on_market) AS mean_days, stddev_samp(time_on_market) AS std_days,
       row_number() OVER (
           ORDER BY sum(value::DECIMAL(38, 6))::DOUBLE / count(value) NULLS LAST,
                    neighborhood_group) AS price_rank,
       row_number() OVER (
           ORDER BY sum(time_on_market::DECIMAL(38, 6))::DOUBLE / count(time_on_market) NULLS LAST,
                    neighborhood_group) AS days_rank
FROM matched_listings
JOIN group_rare_by_count USING (unit_id, place_id)
GROUP BY neighborhood_group
