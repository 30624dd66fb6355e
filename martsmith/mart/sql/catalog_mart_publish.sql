WITH registrations AS (FROM registration_reextract),
members AS (SELECT cnsm_id, count(*) AS member_rows FROM (SELECT DISTINCT * FROM {{registrations_with_addresses}}) GROUP BY 1),
sales AS (
    SELECT cnsm_id, count(*) AS fact_rows
    FROM (SELECT cust_id FROM transaction_sync UNION ALL SELECT cust_id FROM receipt_deltas)
    LEFT JOIN members ON cnsm_id = cust_id
    GROUP BY 1
)
SELECT cnsm_id, coalesce(member_rows, 0) AS member_rows, coalesce(fact_rows, 0) AS fact_rows
FROM members FULL JOIN sales USING (cnsm_id)
