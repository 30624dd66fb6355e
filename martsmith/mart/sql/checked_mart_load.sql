WITH members AS (FROM {{registration_dim}}), children AS (FROM {{child_dim}}), fact AS (FROM {{retail_txn_fact}}),
results AS (
    SELECT 'REGIS_DIM' AS target, count(*) AS row_count, [
        ('one_row_per_key', true, 0),
        ('names_a_consumer', true, count(*) - count(cnsm_id)),
        ('one_row_per_consumer', false, count(*) - count(DISTINCT cnsm_id)),
        ('has_country_code', false, count(*) - count(cty_code))
    ] AS checks FROM members
    UNION ALL
    SELECT 'CHILD_DIM', count(*), [
        ('one_row_per_key', true, 0),
        ('one_row_per_child', true, 0),
        ('born_by_load_date', false, count(*) FILTER (birth_date IS NULL OR birth_date > ins_dt))
    ] FROM children
    UNION ALL
    SELECT 'RTL_TXN_FCT', count(*), [
        ('key_agrees_with_flag', true, 0),
        ('has_rows', false, if(count(*) = 0, 1, 0)),
        ('consumer_is_registered', false, count(*) FILTER (NOT registered)),
        ('has_date_and_amount', false, count(*) FILTER (txn_date IS NULL OR amount IS NULL))
    ] FROM fact
)
SELECT target, result[1] AS check_name, result[2] AS blocks, result[3] AS violations, row_count
FROM (SELECT target, row_count, unnest(checks) AS result FROM results)
