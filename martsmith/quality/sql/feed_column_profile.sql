WITH cells AS (
    SELECT 'registration_extract' AS table_name, column_name, value
    FROM registration_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'receipt_deltas', column_name, value
    FROM receipt_deltas UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, file_date))))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS uses FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(uses) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
