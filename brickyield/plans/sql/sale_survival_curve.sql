WITH exposed AS (
    SELECT trunc(value / 200000)::BIGINT * 200000 AS price_bin, time_on_market, sold,
           count(*) OVER (PARTITION BY price_bin ORDER BY time_on_market DESC) AS at_risk
    FROM listings
    WHERE sold IN (0, 1) AND value IS NOT NULL AND time_on_market >= 0
)
SELECT price_bin, time_on_market, at_risk, count(*) AS sold_listings,
       product(1 - count(*) / at_risk) OVER (PARTITION BY price_bin ORDER BY time_on_market)
           AS unsold_share
FROM exposed
WHERE sold = 1
GROUP BY price_bin, time_on_market, at_risk
