SELECT unit_id, 'price' AS cap_set, if(rooms < 5, rooms, 5) AS rooms,
       if(garages < 5, garages, 5) AS garages,
       if(useful_area < 400, useful_area, 400) AS useful_area, value
FROM listings
UNION ALL
SELECT unit_id, 'time', if(rooms < 4, rooms, 4), if(garages < 4, garages, 4),
       if(useful_area < 300, useful_area, 300), if(value < 2500000, value, 2500000)
FROM listings
