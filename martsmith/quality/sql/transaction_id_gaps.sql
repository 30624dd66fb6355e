WITH neighbours AS (
    SELECT CAST(app_transaction_id AS HUGEINT) + 1 AS gap_start,
           CAST(lead(app_transaction_id) OVER (ORDER BY app_transaction_id) AS HUGEINT) - 1 AS gap_end
    FROM transaction_sync
)
SELECT CAST(gap_start AS BIGINT) AS gap_start, CAST(gap_end AS BIGINT) AS gap_end,
       count(DISTINCT txn_id) AS warehouse_ids
FROM (FROM neighbours WHERE gap_start <= gap_end) LEFT JOIN txn_fct ON txn_id BETWEEN gap_start AND gap_end
GROUP BY ALL
