WITH subsets AS (
    SELECT 'unsold' AS subset, * FROM listings WHERE sold = 0
    UNION ALL
    SELECT 'sold', * FROM listings WHERE sold = 1
    UNION ALL
    SELECT 'sold_quality_' || interior_quality, * FROM listings
    WHERE sold = 1 AND interior_quality BETWEEN 1 AND 3
)
SELECT * EXCLUDE (latitude, longitude, sold) FROM subsets
