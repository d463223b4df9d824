-- uses: decoded_replies
SELECT response_id, point_id, basis, neighborhood, components FROM decoded_replies
