-- uses: supplied_scores
SELECT unit_id, place_id, value, predicted_price FROM supplied_scores WHERE source = 'listings'
