WITH tokens AS (
    SELECT place_id, string_split(address, ',') AS token FROM addresses
)
SELECT place_id,
       trim(string_split(token[1], '-')[-1], ' ') AS street,
       trim(string_split(token[-4], '-')[-1], ' ') AS neighborhood,
       trim(token[-2], ' ') AS postcode,
       string_split(token[-4], '-')[-1] AS raw_neighborhood,
       token[-2] AS raw_postcode
FROM tokens
