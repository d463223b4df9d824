WITH sales AS (
    SELECT *, trunc(predicted_days / 7)::BIGINT * 7 AS week_bin,
           round(100 * sum(value + profit) OVER (PARTITION BY round_id ORDER BY week_bin))
               >= round(100 * sum(value) OVER (PARTITION BY round_id)) AS is_paid_back
    FROM purchases
    WHERE value IS NOT NULL AND predicted_days IS NOT NULL AND profit IS NOT NULL
)
SELECT round_id, count(*) AS units, sum(value) AS spend, sum(profit) AS profit,
       sum(sales.profit) / nullif(sum(value), 0) AS return_rate,
       min(week_bin) FILTER (is_paid_back) AS payback_bin
FROM sales
GROUP BY round_id
