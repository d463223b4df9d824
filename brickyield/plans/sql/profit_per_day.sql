SELECT unit_id, point_estimate - value AS profit,
       if(estimated_days > 0, profit / estimated_days, NULL) AS profit_per_day,
       point_estimate - least(value, 2500000) AS capped_profit,
       capped_profit / nullif(estimated_days, 0) AS capped_profit_per_day
FROM targets
JOIN appraisals USING (unit_id)
