-- The filled lines of the drop folder, numbered from 1 within each file and split at pipes outside quotes.
SELECT file_name, line_text,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
       list_transform(regexp_extract_all('|' || line_text, '\|(?:[^"|]|"[^"]*"|"[^"]*$)*'), lambda f: f[2:]) AS fields
FROM drop_lines
WHERE trim(line_text, ' ') <> ''
