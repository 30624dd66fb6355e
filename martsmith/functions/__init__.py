"""Column expressions. Each takes a column name or SQL expression and runs inside the JVM."""
