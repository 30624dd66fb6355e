SELECT coalesce(s.app_transaction_id, w.txn_id) AS txn_id,
       CASE WHEN count(s.app_transaction_id) = 0 THEN 'only_warehouse'
            WHEN count(w.txn_id) = 0 THEN 'only_source'
            WHEN count(w.txn_id) > 1 THEN 'repeated'
            WHEN bool_or(s.create_time IS DISTINCT FROM w.create_time OR s.amount IS DISTINCT FROM w.amount
                         OR s.cust_id IS DISTINCT FROM w.cust_id) THEN 'different' END AS finding,
       count(w.txn_id) AS warehouse_rows, min(s.amount) AS source_amount,
       CAST(sum(w.amount) AS DECIMAL(22, 2)) AS warehouse_amount,
       coalesce(min(s.sync_time) > (SELECT max(sync_time) FROM txn_fct), false) AS pending
FROM transaction_sync s FULL JOIN (FROM txn_fct WHERE txn_id IS NOT NULL) w ON w.txn_id = s.app_transaction_id
GROUP BY 1
HAVING finding IS NOT NULL
