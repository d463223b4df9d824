-- Each point's newest usable reply.
-- uses: decoded_replies
SELECT *
FROM decoded_replies
WHERE basis <> 'unusable'
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY fetched_at DESC, response_id DESC) = 1
