WITH weeks AS (
    SELECT trunc(predicted_days / 7)::BIGINT * 7 AS week_bin, count(profit) AS expected_sales,
           coalesce(sum(profit), 0) AS profit
    FROM purchases
    WHERE predicted_days IS NOT NULL
    GROUP BY week_bin
)
SELECT *, sum(profit) OVER (ORDER BY week_bin) AS cumulative_profit FROM weeks
