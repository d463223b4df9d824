-- uses: supplied_scores
SELECT unit_id, place_id, predicted_price,
       base_days + t['rooms'] * least(rooms, 4) + t['garages'] * least(garages, 4)
           + t['useful_area'] * least(useful_area, 300) + t['value'] * predicted_price
           AS predicted_days
FROM supplied_scores
WHERE source = 'targets'
