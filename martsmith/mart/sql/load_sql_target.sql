-- Spark's plain cast also skips control characters around the number, and reads a bare fraction as 0.
WITH parts AS (
    SELECT regis_cnsm_id,
           regexp_extract(regis_cty_code, '^[\x00-\x20\x7f]*([+-]?)(\d*)([.]\d*)?[\x00-\x20\x7f]*$',
                          ['sign', 'whole', 'rest']) AS n
    FROM registration_extract
)
SELECT CASE WHEN n.whole || n.rest <> '' THEN TRY_CAST(n.sign || '0' || n.whole AS SMALLINT) END AS cty_code,
       address.state AS state, count(DISTINCT consumer_id) AS consumer_count, DATE '2024-02-01' AS ins_dt
FROM parts JOIN address_docs ON consumer_id = regis_cnsm_id
GROUP BY ALL
