SELECT regis_cnsm_id AS cnsm_id, regis_cty_code AS cty_code, regis_id, regis_date, regis_lty_id AS lty_id,
       regis_channel, regis_gender, regis_city
FROM registration_extract
