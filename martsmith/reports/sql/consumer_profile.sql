SELECT cnsm_id, registered_on, child_count,
       (SELECT count(*) FROM address_docs WHERE consumer_id = cnsm_id) AS address_count,
       (SELECT count(*) FROM transaction_sync WHERE cust_id = cnsm_id) AS txn_count,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) FROM transaction_sync WHERE cust_id = cnsm_id)
           AS amount_total,
       (SELECT min(create_time) FROM transaction_sync WHERE cust_id = cnsm_id) AS first_txn,
       (SELECT max(create_time) FROM transaction_sync WHERE cust_id = cnsm_id) AS last_txn,
       (SELECT store_code FROM transaction_sync WHERE cust_id = cnsm_id AND store_code IS NOT NULL
        GROUP BY store_code ORDER BY count(*) DESC, store_code LIMIT 1) AS home_store,
       (SELECT count(DISTINCT receipt_id) FROM receipt_deltas WHERE cust_id = cnsm_id) AS receipt_count
FROM (
    SELECT regis_cnsm_id AS cnsm_id, min(registered_on) AS registered_on, count(DISTINCT child_id) AS child_count
    FROM {{dated_registrations}} WHERE regis_cnsm_id IS NOT NULL GROUP BY regis_cnsm_id
)
