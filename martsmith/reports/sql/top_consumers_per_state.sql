SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY sum(amount) DESC, cust_id) AS INTEGER) AS spend_rank,
       cust_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_total, count(*) AS txn_count
FROM transaction_sync JOIN {{current_address}} ON consumer_id = cust_id
WHERE amount IS NOT NULL AND state IS NOT NULL
GROUP BY state, cust_id
QUALIFY spend_rank <= 10
