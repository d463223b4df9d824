-- Each unit's newest update.
SELECT *
FROM listing_updates
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY updated_at DESC, update_id DESC) = 1
