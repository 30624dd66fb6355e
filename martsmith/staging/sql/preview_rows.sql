SELECT *, DATE '2024-02-01' AS ins_dt FROM transaction_sync ORDER BY app_transaction_id LIMIT 5
