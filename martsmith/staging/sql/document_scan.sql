SELECT _id, consumer_id, CAST(to_json(address) AS VARCHAR) AS address, updated_at FROM address_docs
