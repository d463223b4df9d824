-- uses: location_names, location_counts
WITH totals AS (
    SELECT field, count(*) AS matched_rows, count(*) - count(name) AS missing,
           count(DISTINCT name) AS distinct_names
    FROM location_names
    GROUP BY field
), most_frequent AS (
    SELECT field, name AS top_name, listings AS top_rows
    FROM location_counts
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count_rank, name) = 1
)
SELECT field, coalesce(matched_rows, 0) AS matched_rows, coalesce(missing, 0) AS missing,
       coalesce(distinct_names, 0) AS distinct_names, top_name, top_rows
FROM (VALUES ('postcode'), ('neighborhood'), ('street')) AS fields (field)
LEFT JOIN totals USING (field)
LEFT JOIN most_frequent USING (field)
