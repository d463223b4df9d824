WITH curve AS (
    SELECT trunc(value / 30000)::BIGINT * 30000 AS price_bin, count(*) AS listings,
           avg(time_on_market) AS mean_days
    FROM listings
    WHERE sold = 1 AND value IS NOT NULL AND time_on_market IS NOT NULL
    GROUP BY price_bin
)
SELECT *, lag(price_bin) OVER upwards AS previous_bin,
       mean_days - lag(mean_days) OVER upwards AS days_change
FROM curve
WINDOW upwards AS (ORDER BY price_bin)
