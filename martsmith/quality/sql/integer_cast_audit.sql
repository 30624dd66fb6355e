WITH texts AS (
    SELECT 'regis_cty_code' AS column_name, regis_cty_code AS text, CAST(cty_code AS INTEGER) AS value
    FROM {{cast_smallint}}
    UNION ALL SELECT 'regis_id', regis_id, regis_number FROM {{cast_integer}}
)
SELECT column_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(trim(text, ' '), '[+-]?[0-9]+([.][0-9]*)?') THEN 'invalid'
            WHEN value IS NULL THEN 'overflow'
            WHEN regexp_matches(text, '[.][0-9]*[1-9]') THEN 'truncated'
            WHEN text = CAST(value AS VARCHAR) THEN 'clean'
            ELSE 'normalized' END AS outcome,
       count(*) AS row_count, count(DISTINCT text) AS text_count, min(value) AS min_value, max(value) AS max_value
FROM texts
GROUP BY column_name, outcome
