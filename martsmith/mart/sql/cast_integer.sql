SELECT regis_cnsm_id, regis_id,
       TRY_CAST(regexp_extract(regis_id, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) AS regis_number
FROM registration_extract
