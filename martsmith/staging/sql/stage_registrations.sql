SELECT fields[list_position(names, 'regis_cnsm_id')] AS regis_cnsm_id,
       fields[list_position(names, 'regis_cty_code')] AS regis_cty_code,
       fields[list_position(names, 'regis_id')] AS regis_id,
       fields[list_position(names, 'regis_lty_id')] AS regis_lty_id,
       fields[list_position(names, 'regis_date')] AS regis_date,
       fields[list_position(names, 'regis_channel')] AS regis_channel,
       fields[list_position(names, 'regis_gender')] AS regis_gender,
       fields[list_position(names, 'regis_city')] AS regis_city,
       fields[list_position(names, 'child_id')] AS child_id,
       fields[list_position(names, 'child_gender')] AS child_gender,
       fields[list_position(names, 'child_dob')] AS child_dob,
       DATE '2024-02-01' AS ins_dt
FROM {{drop_file_records}}
WHERE file_name GLOB 'registrations_*.csv'
