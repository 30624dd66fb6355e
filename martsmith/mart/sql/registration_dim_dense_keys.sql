SELECT row_number() OVER (
           ORDER BY cnsm_id, cty_code NULLS FIRST, regis_id NULLS FIRST, regis_date NULLS FIRST, lty_id NULLS FIRST,
                    regis_channel NULLS FIRST, regis_gender NULLS FIRST, regis_city NULLS FIRST,
                    street NULLS FIRST, city NULLS FIRST, state NULLS FIRST
       ) AS regis_key, *
FROM (SELECT DISTINCT * FROM {{inner_equi_join}})
