WITH sales AS (
    SELECT value, time_on_market, unnest([200000, 30000, 1000])::BIGINT AS width
    FROM listings
    WHERE sold = 1 AND value IS NOT NULL
)
SELECT width, trunc(value / width)::BIGINT * width AS price_bin,
       coalesce(avg(time_on_market), if(width = 30000, NULL, 0)) AS mean_days,
       coalesce(stddev_samp(time_on_market), if(width = 30000, NULL, 0)) AS std_days,
       count(*) AS listings
FROM sales
GROUP BY width, price_bin
