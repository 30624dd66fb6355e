WITH marked AS (
    SELECT *, coalesce(create_time > lag(create_time) OVER equal_purchases + INTERVAL 60 SECOND, true) AS opens
    FROM transaction_sync
    WHERE cust_id IS NOT NULL AND store_code IS NOT NULL AND create_time IS NOT NULL AND amount > 0
      AND parent_transaction_id IS NULL
    WINDOW equal_purchases AS (PARTITION BY cust_id, store_code, amount ORDER BY create_time, app_transaction_id)
), runs AS (
    SELECT *,
           count_if(opens) OVER (PARTITION BY cust_id, store_code, amount ORDER BY create_time, app_transaction_id)
               AS run
    FROM marked
)
SELECT app_transaction_id, cust_id, amount, first(app_transaction_id) OVER within_run AS original_id,
       CAST(row_number() OVER within_run - 1 AS INTEGER) AS repeat_no
FROM runs
WINDOW within_run AS (PARTITION BY cust_id, store_code, amount, run ORDER BY create_time, app_transaction_id)
QUALIFY repeat_no > 0
