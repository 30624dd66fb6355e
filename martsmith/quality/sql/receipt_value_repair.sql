WITH damaged AS (
    SELECT DISTINCT file_name, line_no, raw.receipt_id, raw.receipt_date AS date_text, raw.amount AS amount_text,
           trim(raw.receipt_date, ' ') AS day, regexp_replace(trim(raw.amount, ' '), '^[¤$€£] *', '') AS number
    FROM receipt_deltas raw JOIN (SELECT DISTINCT * FROM {{typed_receipt_lines}}) typed USING (file_name, line_no)
    WHERE raw.receipt_date IS NOT NULL AND typed.receipt_date IS NULL OR raw.amount IS NOT NULL AND typed.amount IS NULL
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?|\d\d/\d\d/\d{4}|\d{8}')
                   THEN try_strptime(day, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d']) END AS moment
    FROM damaged
)
SELECT file_name, line_no, receipt_id, date_text, amount_text,
       CASE WHEN year(moment) > 0 THEN CAST(moment AS DATE) END AS receipt_date,
       CASE WHEN regexp_full_match(number, '-?\d{1,10}([.,]\d{1,2})?')
            THEN TRY_CAST(replace(number, ',', '.') AS DECIMAL(12, 2)) END AS amount,
       (date_text IS NULL OR receipt_date IS NOT NULL) AND (amount_text IS NULL OR amount IS NOT NULL) AS repaired
FROM parsed
