WITH flagged AS (
    SELECT *, year(create_time) > 1970 AS running, running AND sync_time > create_time + INTERVAL 24 HOUR AS late
    FROM transaction_sync
)
SELECT store_code, count(*) AS txn_count, count(*) FILTER (create_time IS NULL) AS undated_count,
       count(*) FILTER (NOT running) AS reset_count,
       count(*) FILTER (running AND create_time > sync_time) AS ahead_count, count(*) FILTER (late) AS late_count,
       CAST(max(date_diff('day', create_time, sync_time)) FILTER (late) AS INTEGER) AS longest_delay_days
FROM flagged
GROUP BY store_code
