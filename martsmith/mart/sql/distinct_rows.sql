WITH registrations AS (FROM registration_extract)
SELECT DISTINCT * FROM {{typed_registration_rows}}
