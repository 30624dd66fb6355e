SELECT regis_cnsm_id, regis_cty_code, regis_id, regis_date,
       concat_ws(',',
           CASE WHEN coalesce(trim(regis_cnsm_id, ' '), '') = '' THEN 'no_consumer'
                WHEN regis_cnsm_id NOT IN {{registered_consumers}} THEN 'no_address' END,
           CASE WHEN regis_cty_code IS NOT NULL
                 AND TRY_CAST(regexp_extract(regis_cty_code, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS SMALLINT) IS NULL
                THEN 'bad_cty_code' END,
           CASE WHEN regis_id IS NOT NULL
                 AND TRY_CAST(regexp_extract(regis_id, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) IS NULL
                THEN 'bad_regis_id' END,
           CASE WHEN regis_date IS NOT NULL AND registered_on IS NULL THEN 'bad_date' END) AS reasons
FROM {{dated_registrations}}
WHERE reasons <> ''
