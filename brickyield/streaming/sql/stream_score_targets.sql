-- uses: chained_predict
SELECT unit_id, place_id, predicted_price, predicted_days, value AS cost,
       predicted_price - value AS profit, profit / predicted_days AS profit_per_day
FROM chained_predict
JOIN targets USING (unit_id)
WHERE value > 0 AND predicted_price > value AND predicted_days > 0
