WITH homes AS (
    SELECT updated_at, address.state AS to_state,
           lag(address.state) OVER (PARTITION BY consumer_id ORDER BY updated_at NULLS FIRST, _id) AS from_state
    FROM address_docs
    WHERE consumer_id IS NOT NULL AND address.state IS NOT NULL
)
SELECT CAST(date_trunc('month', updated_at) AS DATE) AS move_month, from_state, to_state, count(*) AS move_count
FROM homes
WHERE from_state <> to_state
GROUP BY ALL
