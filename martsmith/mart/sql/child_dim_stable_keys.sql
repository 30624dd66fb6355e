SELECT CAST('0x' || md5(strlen(cnsm_id) || ':' || cnsm_id || strlen(child_id) || ':' || child_id)[:15] AS BIGINT)
           AS child_key,
       cnsm_id, child_id
FROM {{child_dim}}
