SELECT trunc(value / 200000)::BIGINT * 200000 AS price_bin, interior_quality,
       avg(time_on_market) AS mean_days, stddev_samp(time_on_market) AS std_days,
       count(*) AS listings
FROM listings
WHERE sold = 1 AND interior_quality BETWEEN 1 AND 3 AND value IS NOT NULL
GROUP BY price_bin, interior_quality
