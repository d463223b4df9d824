SELECT trunc(useful_area / 50)::BIGINT * 50 AS area_bin,
       coalesce(avg(value), 0) AS mean_value, coalesce(stddev_samp(value), 0) AS std_value,
       count(sold) AS listings
FROM listings
WHERE useful_area IS NOT NULL
GROUP BY area_bin
