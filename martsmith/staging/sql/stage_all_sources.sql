SELECT feed, row_count, DATE '2024-02-01' AS ins_dt
FROM (
    SELECT 'SB' AS feed, count(*) AS row_count FROM transaction_sync
    UNION ALL SELECT 'OL', count(*) FROM {{stage_receipts}}
    UNION ALL SELECT 'CP', count(*) FROM {{stage_registrations}}
    UNION ALL SELECT 'ADDR', count(*) FROM address_docs
)
