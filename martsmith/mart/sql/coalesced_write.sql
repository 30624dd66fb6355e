SELECT store_code, channel, count(*) AS txn_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_total
FROM transaction_sync
GROUP BY store_code, channel
