WITH newest AS (
    SELECT consumer_id, address FROM address_docs WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY updated_at DESC NULLS LAST, _id DESC) = 1
),
consumers AS (
    SELECT consumer_id, address.state AS state, address.city AS city, address.postcode AS postcode
    FROM (SELECT consumer_id FROM address_docs UNION SELECT cust_id FROM transaction_sync) LEFT JOIN newest USING (consumer_id)
    WHERE consumer_id IS NOT NULL
),
by_postcode AS (SELECT *, count(*) OVER (PARTITION BY state, city, postcode) >= 5 AS whole FROM consumers),
by_city AS (SELECT *, whole OR count(*) OVER (PARTITION BY whole, state, city) >= 5 AS has_city FROM by_postcode),
by_state AS (SELECT *, has_city OR count(*) OVER (PARTITION BY has_city, state) >= 5 AS has_state FROM by_city),
sales AS (SELECT cust_id AS consumer_id, count(*) AS txn_count, sum(amount) AS amount FROM transaction_sync GROUP BY 1)
-- The two keys are HMAC's inner and outer form of the trial secret.
SELECT sha256(unhex('28392f287133323025' || repeat('5c', 55)
                    || sha256(unhex('425345421b59585a4f' || repeat('36', 55)) || encode(consumer_id)))) AS pseudonym,
       if(has_state, state, NULL) AS state, if(has_city, city, NULL) AS city, if(whole, postcode, NULL) AS postcode,
       CAST(whole AS INTEGER) + CAST(has_city AS INTEGER) + CAST(has_state AS INTEGER) AS place_level,
       coalesce(txn_count, 0) AS txn_count, CAST(coalesce(amount, 0) AS DECIMAL(22, 2)) AS amount_total
FROM by_state LEFT JOIN sales USING (consumer_id)
