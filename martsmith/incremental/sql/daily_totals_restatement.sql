SELECT CAST(create_time AS DATE) AS txn_date, store_code, count(*) AS txn_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_total,
       count(*) FILTER (sync_time >= '2024-01-01') AS new_count,
       min(sync_time) < '2024-01-01' AND max(sync_time) >= '2024-01-01' AS restated
FROM transaction_sync
WHERE create_time IS NOT NULL
GROUP BY txn_date, store_code
