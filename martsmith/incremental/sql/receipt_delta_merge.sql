SELECT receipt_id, cust_id, receipt_date, amount, store_code, file_date
FROM {{typed_receipt_lines}}
WHERE receipt_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY file_date DESC, file_name DESC, line_no DESC) = 1
    AND change_type IS DISTINCT FROM 'VOID'
