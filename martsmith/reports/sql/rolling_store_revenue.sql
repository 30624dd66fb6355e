WITH sales AS (
    SELECT store_code, CAST(create_time AS DATE) AS txn_date, cust_id, amount
    FROM transaction_sync WHERE store_code IS NOT NULL AND create_time IS NOT NULL
)
SELECT d.store_code, d.txn_date,
       CAST(coalesce(sum(amount) FILTER (s.txn_date = d.txn_date), 0) AS DECIMAL(22, 2)) AS day_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_28d, count(DISTINCT cust_id) AS consumers_28d
FROM (SELECT DISTINCT store_code, txn_date FROM sales) d
JOIN sales s ON s.store_code = d.store_code AND s.txn_date BETWEEN d.txn_date - 27 AND d.txn_date
GROUP BY d.store_code, d.txn_date
