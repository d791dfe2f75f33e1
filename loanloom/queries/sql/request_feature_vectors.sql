-- uses: valid_request_fields as fields, vectors
SELECT id AS request_id, x AS features FROM vectors WHERE fill = 'zero'
