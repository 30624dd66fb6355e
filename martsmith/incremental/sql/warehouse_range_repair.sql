WITH source AS (SELECT app_transaction_id AS txn_id, create_time, amount, cust_id FROM transaction_sync),
stored AS (SELECT txn_id, create_time, amount, cust_id FROM txn_fct),
drifted AS ((FROM source EXCEPT ALL FROM stored) UNION ALL (FROM stored EXCEPT ALL FROM source))
SELECT txn_id, create_time, amount, cust_id, sync_time, false AS reloaded
FROM txn_fct ANTI JOIN drifted USING (txn_id)
UNION ALL
SELECT app_transaction_id, create_time, amount, cust_id, sync_time, true
FROM transaction_sync SEMI JOIN drifted ON app_transaction_id = txn_id
