WITH days AS (
    SELECT regis_cnsm_id AS cnsm_id, file_date, [regis_lty_id, regis_channel, regis_gender, regis_city] AS state
    FROM registration_updates
    WHERE regis_cnsm_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY regis_cnsm_id, file_date ORDER BY file_name DESC, line_no DESC) = 1
), changes AS (
    FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cnsm_id ORDER BY file_date)
)
SELECT cnsm_id, CAST(row_number() OVER by_date AS INTEGER) AS version_no,
       state[1] AS lty_id, state[2] AS regis_channel, state[3] AS regis_gender, state[4] AS regis_city,
       file_date AS valid_from, lead(file_date) OVER by_date AS valid_to,
       lead(file_date) OVER by_date IS NULL AS is_current
FROM changes
WINDOW by_date AS (PARTITION BY cnsm_id ORDER BY file_date)
