SELECT file_name, line_no, receipt_id, count(app_transaction_id) AS candidate_count,
       first(app_transaction_id ORDER BY abs(days), app_transaction_id) AS app_transaction_id,
       CAST(first(days ORDER BY abs(days), app_transaction_id) AS INTEGER) AS day_offset
FROM (
    SELECT r.file_name, r.line_no, r.receipt_id, t.app_transaction_id,
           CAST(t.create_time AS DATE) - r.receipt_date AS days
    FROM (SELECT DISTINCT * FROM {{typed_receipt_lines}} WHERE change_type = 'NEW') r
    LEFT JOIN transaction_sync t
      ON t.cust_id = r.cust_id AND t.amount = r.amount
     AND CAST(t.create_time AS DATE) BETWEEN r.receipt_date - 1 AND r.receipt_date + 1
)
GROUP BY file_name, line_no, receipt_id
