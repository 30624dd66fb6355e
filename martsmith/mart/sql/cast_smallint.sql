SELECT regis_cnsm_id, regis_cty_code,
       TRY_CAST(regexp_extract(regis_cty_code, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS SMALLINT) AS cty_code
FROM registration_extract
