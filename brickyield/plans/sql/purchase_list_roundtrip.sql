SELECT *, rank() OVER (ORDER BY predicted_days NULLS LAST) AS sale_rank FROM purchases
