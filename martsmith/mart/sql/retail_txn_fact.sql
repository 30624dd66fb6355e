SELECT *, coalesce(cust_id IN {{registered_consumers}}, false) AS registered
FROM (
    SELECT 'SB' AS source_feed, CAST(app_transaction_id AS VARCHAR) AS txn_ref, cust_id,
           CAST(create_time AS DATE) AS txn_date, amount, CAST(NULL AS VARCHAR) AS change_type
    FROM transaction_sync
    UNION ALL
    SELECT 'OL', receipt_id, cust_id, receipt_date, amount, change_type FROM {{typed_receipt_lines}}
)
