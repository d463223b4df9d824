-- uses: matched_listings
SELECT row_number() OVER (ORDER BY postcode NULLS LAST) AS sort_order, postcode
FROM matched_listings
GROUP BY postcode
