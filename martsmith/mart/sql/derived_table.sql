SELECT row_number() OVER (ORDER BY cnsm_id, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS address_key, *
FROM (SELECT DISTINCT consumer_id AS cnsm_id, street, city, state FROM {{drop_columns}} WHERE consumer_id IS NOT NULL)
