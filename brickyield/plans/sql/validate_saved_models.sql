-- uses: supplied_scores
WITH errors AS (
    SELECT sold, abs(value - predicted_price) / nullif(abs(value), 0) AS price_error,
           base_days + t['rooms'] * rooms + t['garages'] * garages + t['useful_area'] * useful_area
               + t['value'] * value AS predicted_days,
           (time_on_market - predicted_days) / nullif(abs(time_on_market), 0) AS e,
           CASE sold WHEN 1 THEN (abs(e) - e) / 2 WHEN 0 THEN (abs(e) + e) / 2 ELSE e END
               AS time_error
    FROM supplied_scores
    WHERE source = 'listings'
)
SELECT 'price' AS model_name, count(price_error) AS scored, avg(price_error) AS mean_error
FROM errors
UNION ALL
SELECT 'time', count(time_error), avg(time_error) FROM errors
