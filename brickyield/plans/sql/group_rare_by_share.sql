-- uses: matched_listings
SELECT neighborhood, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share,
       if(100 * count(*) < sum(count(*)) OVER (), 'Other', neighborhood) AS label
FROM matched_listings
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood
