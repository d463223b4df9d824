-- uses: matched_listings
WITH sales AS (
    SELECT * FROM matched_listings JOIN listing_history USING (unit_id)
    WHERE sold = 1 AND value > 0 AND useful_area > 0 AND price_paid > 0
        AND floor(time_on_market) BETWEEN 0 AND DATE '9999-12-31' - advertised_on
    QUALIFY place_id = min(place_id) OVER (PARTITION BY unit_id)),
months AS (
    SELECT neighborhood,
        date_trunc('month', advertised_on + floor(time_on_market)::INTEGER)::DATE AS month_start,
        count(*) AS sales,
        median(price_paid / useful_area) AS paid_per_m2,
        median(price_paid / value) AS paid_to_asking
    FROM sales WHERE neighborhood IS NOT NULL GROUP BY ALL)
SELECT now.*, now.paid_per_m2 / earlier.paid_per_m2 AS year_ratio
FROM months now LEFT JOIN months earlier
    ON earlier.neighborhood = now.neighborhood
    AND earlier.month_start + INTERVAL 12 MONTH = now.month_start
