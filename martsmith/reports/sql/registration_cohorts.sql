WITH members AS (
    SELECT regis_cnsm_id AS cust_id, CAST(date_trunc('month', min(registered_on)) AS DATE) AS cohort_month
    FROM {{dated_registrations}} WHERE regis_cnsm_id IS NOT NULL GROUP BY regis_cnsm_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, create_time) AS INTEGER) AS month_no, cohort_size,
       count(DISTINCT cust_id) AS buyer_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_total,
       count(DISTINCT cust_id) / cohort_size AS retention
FROM sized JOIN transaction_sync USING (cust_id)
WHERE amount > 0 AND create_time >= cohort_month
GROUP BY cohort_month, month_no, cohort_size
