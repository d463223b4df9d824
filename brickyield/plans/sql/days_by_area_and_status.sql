WITH curves AS (
    SELECT trunc(useful_area / 25)::BIGINT * 25 AS area_bin, sold, count(*) AS size,
           coalesce(avg(time_on_market), 0) AS mean, coalesce(stddev_samp(time_on_market), 0) AS std
    FROM listings
    WHERE useful_area IS NOT NULL
    GROUP BY area_bin, sold
)
SELECT area_bin,
       s.mean AS sold_mean_days, s.std AS sold_std_days, coalesce(s.size, 0) AS sold_listings,
       u.mean AS unsold_mean_days, u.std AS unsold_std_days, coalesce(u.size, 0) AS unsold_listings,
       sold_listings + unsold_listings AS listings
FROM (SELECT * FROM curves WHERE sold = 1) AS s
FULL JOIN (SELECT * FROM curves WHERE sold = 0) AS u USING (area_bin)
