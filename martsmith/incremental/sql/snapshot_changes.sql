WITH counts AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM (SELECT *, false AS is_new FROM registration_extract UNION ALL SELECT *, true FROM registration_reextract)
    GROUP BY ALL
)
SELECT * EXCLUDE (old_count, new_count), if(new_count > old_count, 'added', 'removed') AS change_type, old_count, new_count
FROM counts
WHERE old_count <> new_count
