SELECT app_transaction_id, cust_id, create_time, _id AS doc_id, address.city AS city, address.state AS state
FROM transaction_sync
LEFT JOIN (FROM address_docs WHERE address IS NOT NULL) ON consumer_id = cust_id AND updated_at <= create_time
QUALIFY row_number() OVER (PARTITION BY app_transaction_id ORDER BY updated_at DESC, _id DESC) = 1
