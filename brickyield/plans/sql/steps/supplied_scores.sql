-- The supplied price, and the part of the supplied time model that no cap touches.
-- uses: supplied_weights
SELECT *,
       p['intercept'] + p['garages'] * garages + p['useful_area'] * useful_area
           + p['group_value'] * group_value AS predicted_price,
       t['intercept'] + t['interior_quality'] * interior_quality + t['group_rooms'] * group_rooms
           + t['group_garages'] * group_garages + t['group_area'] * group_area
           + t['group_value'] * group_value + t['group_days'] * group_days AS base_days
FROM supplied_weights
