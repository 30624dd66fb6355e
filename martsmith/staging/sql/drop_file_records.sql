-- Each record's values beside the lower-case names in its file's header.
WITH lines AS (
    SELECT file_name, place,
           list_transform(fields, lambda f:
               nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
               AS fields
    FROM {{drop_file_lines}}
)
SELECT r.file_name, r.fields, list_transform(h.fields, lambda f: lower(f)) AS names
FROM lines r JOIN lines h ON h.file_name = r.file_name AND h.place = 1 AND r.place > 1
