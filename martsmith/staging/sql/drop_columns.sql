SELECT consumer_id, updated_at, address.street AS street, address.city AS city, address.state AS state FROM address_docs
