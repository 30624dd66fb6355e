SELECT regis_cnsm_id AS cnsm_id, child_id, min(child_gender) AS child_gender, min(born_on) AS birth_date,
       DATE '2024-02-01' AS ins_dt
FROM {{dated_registrations}}
WHERE regis_cnsm_id IS NOT NULL AND child_id IS NOT NULL
GROUP BY regis_cnsm_id, child_id
