-- uses: application_fields
SELECT * FROM application_fields WHERE target IS NOT NULL
