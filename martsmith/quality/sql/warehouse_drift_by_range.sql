WITH source AS (SELECT app_transaction_id AS id, create_time, amount, cust_id FROM transaction_sync),
     warehouse AS (SELECT txn_id AS id, create_time, amount, cust_id FROM txn_fct WHERE txn_id IS NOT NULL),
     differences AS ((FROM source EXCEPT ALL FROM warehouse) UNION ALL (FROM warehouse EXCEPT ALL FROM source)),
     sides AS (SELECT id, true AS in_source FROM source UNION ALL SELECT id, false FROM warehouse)
SELECT id & -1024 AS first_id, id | 1023 AS last_id,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS warehouse_rows
FROM sides
WHERE id & -1024 IN (SELECT id & -1024 FROM differences)
GROUP BY ALL
