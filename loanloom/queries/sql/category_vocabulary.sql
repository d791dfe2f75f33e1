-- uses: labelled_fields, field_names
SELECT name AS category,
       text AS category_level,
       name || '_' || text AS feature,
       (11 + row_number() OVER (ORDER BY place, text))::INT AS feature_position
FROM (SELECT DISTINCT name, text FROM labelled_fields WHERE text IS NOT NULL) JOIN field_names USING (name)
