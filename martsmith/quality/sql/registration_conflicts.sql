WITH counted AS (
    SELECT regis_cnsm_id AS cnsm_id, attribute, value, count(*) AS uses
    FROM registration_extract UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (regis_lty_id, regis_date, regis_channel, regis_gender, regis_city)
    )
    WHERE regis_cnsm_id IS NOT NULL
    GROUP BY ALL
)
SELECT cnsm_id, attribute, count(value) AS value_count,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(uses) FILTER (value IS NOT NULL) AS top_count,
       coalesce(max(uses) FILTER (value IS NULL), 0) AS null_count
FROM counted
GROUP BY cnsm_id, attribute
HAVING count(value) > 1
