WITH cells AS (
    SELECT 'listings' AS source, column_name, number
    FROM (SELECT COLUMNS(* EXCLUDE (unit_id))::DOUBLE FROM listings)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'targets', column_name, number
    FROM (SELECT COLUMNS(* EXCLUDE (unit_id))::DOUBLE FROM targets)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
), caps (column_name, price_cap, time_cap) AS (
    VALUES ('rooms', 5, 4), ('garages', 5, 4), ('useful_area', 400, 300), ('value', NULL, 2500000)
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(number) AS missing,
       min(number) AS lowest, max(number) AS highest,
       if(price_cap IS NULL, NULL, count(*) FILTER (number > price_cap)) AS over_price_cap,
       if(time_cap IS NULL, NULL, count(*) FILTER (number > time_cap)) AS over_time_cap
FROM cells
LEFT JOIN caps USING (column_name)
GROUP BY source, column_name, price_cap, time_cap
