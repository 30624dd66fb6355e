FROM {{child_dim}}
