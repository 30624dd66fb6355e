FROM {{distinct_rows}}
