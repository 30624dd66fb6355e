SELECT DISTINCT * EXCLUDE (file_date), file_date AS ins_dt,
       (SELECT count(DISTINCT file_date) FROM registration_updates) AS snapshot_count
FROM registration_updates
WHERE file_date = (SELECT max(file_date) FROM registration_updates WHERE file_date <= DATE '2024-01-10')
