WITH earlier AS (
    SELECT DISTINCT * FROM {{inner_equi_join}}
), later AS (
    WITH registrations AS (
        (FROM registration_extract ANTI JOIN registration_updates USING (regis_cnsm_id))
        UNION ALL BY NAME
        (FROM registration_updates QUALIFY file_date = max(file_date) OVER (PARTITION BY regis_cnsm_id))
    )
    SELECT DISTINCT * FROM {{registrations_with_addresses}}
)
SELECT *, 'kept' AS status FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'retired' FROM (FROM earlier EXCEPT FROM later)
