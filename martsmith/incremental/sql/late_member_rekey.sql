WITH late AS (
    SELECT regis_cnsm_id AS cust_id, min(file_date) AS known_since
    FROM registration_updates SEMI JOIN address_docs ON consumer_id = regis_cnsm_id
    GROUP BY regis_cnsm_id
)
SELECT app_transaction_id, cust_id, known_since IS NOT NULL AS resolved, known_since
FROM (FROM transaction_sync ANTI JOIN {{registered_consumers}} ON cnsm_id = cust_id)
LEFT JOIN late USING (cust_id)
