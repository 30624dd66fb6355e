-- The extract with its two dates parsed.
SELECT *,
       CASE WHEN regexp_full_match(regis_date, '\d{4}-\d\d-\d\d') AND regis_date >= '0001'
            THEN TRY_CAST(regis_date AS DATE) END AS registered_on,
       CASE WHEN regexp_full_match(child_dob, '\d{4}-\d\d-\d\d') AND child_dob >= '0001'
            THEN TRY_CAST(child_dob AS DATE) END AS born_on
FROM registration_extract
