SELECT fields[list_position(names, 'receipt_id')] AS receipt_id,
       fields[list_position(names, 'cust_id')] AS cust_id,
       fields[list_position(names, 'receipt_date')] AS receipt_date,
       fields[list_position(names, 'amount')] AS amount,
       fields[list_position(names, 'store_code')] AS store_code,
       fields[list_position(names, 'change_type')] AS change_type,
       DATE '2024-02-01' AS ins_dt
FROM {{drop_file_records}}
WHERE file_name GLOB 'receipts_*.csv'
