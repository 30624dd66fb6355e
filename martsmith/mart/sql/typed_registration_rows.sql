-- The rows of a relation named "registrations", which the enclosing statement supplies, as the dimension types them.
SELECT regis_cnsm_id AS cnsm_id,
       TRY_CAST(regexp_extract(regis_cty_code, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS SMALLINT) AS cty_code,
       TRY_CAST(regexp_extract(regis_id, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) AS regis_id,
       regis_date, regis_lty_id AS lty_id, regis_channel, regis_gender, regis_city
FROM registrations
