-- Walks down from the roots. A row that no walk reaches is in a loop or leads into one.
WITH RECURSIVE reached AS (
    SELECT app_transaction_id, CASE WHEN parent_transaction_id IS NULL THEN 'complete' ELSE 'orphan' END AS status,
           app_transaction_id AS root_id, 0 AS depth
    FROM transaction_sync t
    WHERE NOT EXISTS (FROM transaction_sync p WHERE p.app_transaction_id = t.parent_transaction_id)
    UNION ALL
    SELECT t.app_transaction_id, r.status, r.root_id, r.depth + 1
    FROM reached r JOIN transaction_sync t ON t.parent_transaction_id = r.app_transaction_id
)
SELECT app_transaction_id, coalesce(status, 'cycle') AS status, root_id, depth,
       CASE WHEN root_id IS NOT NULL
            THEN CAST(coalesce(sum(amount) OVER (PARTITION BY root_id), 0) AS DECIMAL(22, 2)) END
           AS net_amount
FROM transaction_sync LEFT JOIN reached USING (app_transaction_id)
