WITH lines AS {{drop_file_lines}},
files AS (
    SELECT file_name, list_transform(fields, lambda f: lower(f)) AS header,
           CASE WHEN file_name GLOB 'receipts_*.csv'
                THEN ['receipt_id', 'cust_id', 'receipt_date', 'amount', 'store_code', 'change_type']
                WHEN file_name GLOB 'registrations_*.csv'
                THEN ['regis_cnsm_id', 'regis_cty_code', 'regis_id', 'regis_lty_id', 'regis_date', 'regis_channel',
                      'regis_gender', 'regis_city', 'child_id', 'child_gender', 'child_dob'] END AS wanted
    FROM (SELECT DISTINCT file_name FROM drop_lines) LEFT JOIN (FROM lines WHERE place = 1) USING (file_name)
)
SELECT file_name,
       CASE WHEN wanted IS NULL THEN 'ignored' WHEN header IS NULL THEN 'missing' WHEN header = wanted THEN 'ok'
            WHEN list_sort(header) = list_sort(wanted) THEN 'reordered' ELSE 'changed' END AS header_status,
       count(line_text) AS record_count,
       count(*) FILTER (len(fields) < len(header)) AS short_count,
       count(*) FILTER (len(fields) > len(header)) AS long_count,
       count(line_text) - count(DISTINCT line_text) AS repeat_count
FROM files LEFT JOIN (FROM lines WHERE place > 1) USING (file_name)
GROUP BY file_name, header_status
