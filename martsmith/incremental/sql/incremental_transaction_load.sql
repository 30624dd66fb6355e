WITH fetched AS (
    SELECT app_transaction_id AS txn_id, create_time, amount, cust_id, sync_time
    FROM transaction_sync
    WHERE coalesce(sync_time >= (SELECT max(sync_time) FROM txn_fct), true)
)
SELECT *, CASE WHEN txn_id IN (SELECT txn_id FROM txn_fct) THEN 'replaced' ELSE 'added' END AS outcome FROM fetched
UNION ALL
SELECT *, 'kept' FROM txn_fct ANTI JOIN fetched USING (txn_id)
