-- uses: price_by_area, days_by_area_and_status, days_by_price, days_by_price_and_quality
-- uses: neighborhood_profile, street_profile, quality_lift
SELECT 'price_by_area' AS report, 'value' AS series, area_bin::VARCHAR AS bucket,
       mean_value AS figure, listings
FROM price_by_area
UNION ALL
SELECT 'days_by_area_and_status', 'sold', area_bin::VARCHAR, sold_mean_days, sold_listings
FROM days_by_area_and_status WHERE sold_listings > 0
UNION ALL
SELECT 'days_by_area_and_status', 'unsold', area_bin::VARCHAR, unsold_mean_days, unsold_listings
FROM days_by_area_and_status WHERE unsold_listings > 0
UNION ALL
SELECT 'days_by_price', width::VARCHAR, price_bin::VARCHAR, mean_days, listings FROM days_by_price
UNION ALL
SELECT 'days_by_price_and_quality', interior_quality::VARCHAR, price_bin::VARCHAR, mean_days,
       listings
FROM days_by_price_and_quality
UNION ALL
SELECT 'neighborhood_profile', unnest(['value', 'days']), neighborhood_group,
       unnest([mean_value, mean_days]), listings
FROM neighborhood_profile
UNION ALL
SELECT 'street_profile', 'value', street_group, mean_value, listings FROM street_profile
UNION ALL
SELECT 'quality_lift', population || unnest(['_value', '_days']), interior_quality::VARCHAR,
       unnest([value_lift, days_lift]), listings
FROM quality_lift
