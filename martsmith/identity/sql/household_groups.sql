WITH RECURSIVE consumers AS (
    SELECT DISTINCT regis_cnsm_id AS id FROM registration_extract WHERE regis_cnsm_id IS NOT NULL
), holdings AS (
    SELECT regis_cnsm_id AS id, [regis_lty_id] AS token FROM registration_extract
    WHERE regis_cnsm_id IS NOT NULL AND trim(regis_lty_id, ' ') <> '' AND regis_lty_id <> 'L000000000'
    UNION
    SELECT id, [address.street, address.postcode] FROM address_docs JOIN consumers ON id = consumer_id
    WHERE trim(address.street, ' ') <> '' AND trim(address.postcode, ' ') <> '' AND address.postcode <> 'Z0000000'
), links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM holdings a JOIN holdings b USING (token)
), reach AS (
    SELECT id, id AS origin FROM consumers
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
)
SELECT cnsm_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size
FROM (SELECT id AS cnsm_id, min(origin) AS household_id FROM reach GROUP BY id)
