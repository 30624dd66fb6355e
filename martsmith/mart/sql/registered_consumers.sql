SELECT regis_cnsm_id AS cnsm_id FROM registration_extract WHERE regis_cnsm_id IS NOT NULL
INTERSECT
SELECT consumer_id FROM address_docs
