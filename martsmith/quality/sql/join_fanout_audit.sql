SELECT consumer_id IS NULL AS null_id, cp_rows AS registration_rows, addr_rows AS address_rows,
       count(*) AS consumer_count, count(consumer_id) * cp_rows * addr_rows AS paired_rows
FROM {{rows_per_consumer}}
WHERE cp_rows + addr_rows > 0
GROUP BY null_id, cp_rows, addr_rows
