SELECT consumer_id, _id AS doc_id, address.street AS street, address.city AS city, address.state AS state, updated_at,
       count(DISTINCT [address.street, address.city, address.state]) OVER (PARTITION BY consumer_id) AS address_count
FROM address_docs
WHERE consumer_id IS NOT NULL AND address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY updated_at DESC NULLS LAST, _id DESC) = 1
