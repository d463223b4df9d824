-- uses: neighborhood_features
WITH inputs AS (
    SELECT 'price' AS model_name, * FROM neighborhood_features WHERE source = 'listings'
    UNION ALL
    SELECT 'time', * REPLACE (
        least(rooms, 4) AS rooms, least(garages, 4) AS garages,
        least(useful_area, 300) AS useful_area, least(value, 2500000) AS value)
    FROM neighborhood_features
    WHERE source = 'listings' AND sold = 1
), means AS (
    SELECT model_name,
           avg(COLUMNS(* EXCLUDE (model_name, source, unit_id, place_id, neighborhood_group)))
    FROM inputs
    GROUP BY model_name
)
SELECT model_name, feature, feature_mean, abs(coefficient * feature_mean) AS magnitude,
       magnitude / nullif(sum(magnitude) OVER (PARTITION BY model_name), 0) AS share
FROM saved_models
LEFT JOIN (FROM means UNPIVOT (feature_mean FOR feature IN (COLUMNS(* EXCLUDE (model_name)))))
    USING (model_name, feature)
WHERE feature <> 'intercept'
