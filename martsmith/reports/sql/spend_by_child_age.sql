WITH youngest AS (
    SELECT app_transaction_id, cust_id, amount, create_time, max(birth_date) AS born
    FROM transaction_sync LEFT JOIN {{child_dim}} ON cnsm_id = cust_id AND birth_date <= CAST(create_time AS DATE)
    GROUP BY ALL
)
SELECT CAST(year(create_time) - year(born) - CAST(strftime(create_time, '%m%d') < strftime(born, '%m%d') AS INTEGER)
            AS INTEGER) AS age_years,
       count(*) AS txn_count, count(DISTINCT cust_id) AS consumer_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_total
FROM youngest
GROUP BY age_years
