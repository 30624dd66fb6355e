SELECT * EXCLUDE (file_date), file_date AS ins_dt
FROM registration_updates
WHERE file_date = (SELECT max(file_date) FROM registration_updates)
