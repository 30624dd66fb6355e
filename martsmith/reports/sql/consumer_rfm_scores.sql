SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount_total) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (
    SELECT cust_id, CAST(max(create_time) AS DATE) AS last_date, count(*) AS purchase_count,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_total
    FROM transaction_sync
    WHERE cust_id IS NOT NULL AND amount > 0 AND create_time < '2024-02-01'
    GROUP BY cust_id
)
