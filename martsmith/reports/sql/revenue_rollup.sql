SELECT CAST(3 - bit_count(grouping(state, city, txn_month)) AS INTEGER) AS group_level, state, city, txn_month,
       count(*) AS txn_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_total,
       count(DISTINCT cust_id) AS consumer_count
FROM (SELECT *, CAST(date_trunc('month', create_time) AS DATE) AS txn_month FROM transaction_sync)
LEFT JOIN {{current_address}} ON consumer_id = cust_id
GROUP BY ROLLUP (state, city, txn_month)
HAVING count(*) > 0
