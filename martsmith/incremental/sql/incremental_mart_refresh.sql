WITH before AS (
    SELECT consumer_id FROM address_docs WHERE coalesce(updated_at < '2024-01-01', true)
    INTERSECT SELECT regis_cnsm_id FROM registration_extract
), after AS (
    SELECT consumer_id FROM address_docs INTERSECT SELECT regis_cnsm_id FROM registration_reextract
)
SELECT *, coalesce(cust_id IN (FROM before), false) AS was_registered, coalesce(cust_id IN (FROM after), false) AS registered
FROM (
    SELECT 'SB' AS source_feed, CAST(app_transaction_id AS VARCHAR) AS txn_ref, cust_id FROM transaction_sync
    UNION ALL
    SELECT 'OL', receipt_id, cust_id FROM receipt_deltas
)
