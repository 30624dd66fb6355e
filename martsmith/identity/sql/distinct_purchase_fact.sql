-- Three passes pair receipts with transactions one to one: on the same day, the day before and the day after.
WITH posted AS (
    SELECT app_transaction_id, cust_id, store_code, amount, CAST(create_time AS DATE) AS day
    FROM transaction_sync ANTI JOIN {{repeated_charges}} USING (app_transaction_id)
), receipts AS (
    SELECT receipt_id, cust_id, store_code, amount, receipt_date AS day FROM {{receipt_delta_merge}}
), pass_1 AS MATERIALIZED (
    SELECT receipt_id, app_transaction_id
    FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, store_code, amount, day ORDER BY receipt_id) AS place
          FROM receipts)
    JOIN (SELECT * REPLACE (day AS day), row_number() OVER (PARTITION BY cust_id, store_code, amount, posted.day) AS place
          FROM posted)
    USING (cust_id, store_code, amount, day, place)
), pass_2 AS MATERIALIZED (
    SELECT receipt_id, app_transaction_id
    FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, store_code, amount, day ORDER BY receipt_id) AS place
          FROM receipts ANTI JOIN pass_1 USING (receipt_id))
    JOIN (SELECT * REPLACE (day + 1 AS day), row_number() OVER (PARTITION BY cust_id, store_code, amount, posted.day) AS place
          FROM posted ANTI JOIN pass_1 USING (app_transaction_id))
    USING (cust_id, store_code, amount, day, place)
), pass_3 AS (
    SELECT receipt_id, app_transaction_id
    FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, store_code, amount, day ORDER BY receipt_id) AS place
          FROM receipts ANTI JOIN pass_1 USING (receipt_id) ANTI JOIN pass_2 USING (receipt_id))
    JOIN (SELECT * REPLACE (day - 1 AS day), row_number() OVER (PARTITION BY cust_id, store_code, amount, posted.day) AS place
          FROM posted ANTI JOIN pass_1 USING (app_transaction_id) ANTI JOIN pass_2 USING (app_transaction_id))
    USING (cust_id, store_code, amount, day, place)
), judged AS (
    SELECT *, receipt_id IN (SELECT receipt_id FROM (FROM pass_1 UNION ALL FROM pass_2 UNION ALL FROM pass_3)) AS matched
    FROM receipts
)
SELECT 'SB' AS source_feed, CAST(app_transaction_id AS VARCHAR) AS txn_ref, day AS txn_date, cust_id, store_code, amount,
       false AS possible_duplicate
FROM posted
UNION ALL
SELECT 'OL', receipt_id, day, cust_id, store_code, amount, matched FROM judged WHERE NOT matched OR cust_id = 'C000000000'
