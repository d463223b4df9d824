-- uses: matched_listings
SELECT street, count(*) AS listings
FROM matched_listings
WHERE street IS NOT NULL
GROUP BY street
HAVING count(*) >= 0.0045 * (SELECT count(street) FROM matched_listings)
