-- The model inputs, each row with both supplied models as maps from feature to coefficient.
-- uses: neighborhood_features
WITH models AS (
    SELECT model_name, map_from_entries(list((feature, coefficient))) AS weights
    FROM saved_models
    GROUP BY model_name
)
SELECT *,
       (SELECT weights FROM models WHERE model_name = 'price') AS p,
       (SELECT weights FROM models WHERE model_name = 'time') AS t
FROM neighborhood_features
