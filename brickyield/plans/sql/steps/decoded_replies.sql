-- Each distinct geocoder reply with what it says; all null if it is unusable.
WITH documents AS (
    SELECT DISTINCT response_id, point_id, fetched_at,
           CASE WHEN json_valid(response) THEN response END AS document
    FROM geocode_responses
), usable AS (
    SELECT * REPLACE (
        CASE WHEN json_array_length(document, '$.address_components') > 0 THEN document END
        AS document)
    FROM documents
), listed AS (
    SELECT *,
           from_json(json_extract(document, '$.address_components'),
                     '[{"long_name": "VARCHAR", "types": ["VARCHAR"]}]') AS parts,
           [part FOR part IN parts IF list_contains(part.types, 'sublocality')] AS sublocalities
    FROM usable
)
SELECT response_id, point_id, fetched_at,
       CASE WHEN document IS NULL THEN 'unusable'
            WHEN len(sublocalities) > 0 THEN 'sublocality'
            ELSE 'first_component' END AS basis,
       if(len(sublocalities) > 0, sublocalities[-1].long_name, parts[1].long_name) AS neighborhood,
       len(parts)::INTEGER AS components,
       json_extract_string(document, '$.formatted_address') AS address,
       json_extract_string(document, '$.geometry.location.lat')::DOUBLE AS matched_latitude,
       json_extract_string(document, '$.geometry.location.lng')::DOUBLE AS matched_longitude
FROM listed
