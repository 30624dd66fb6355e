"""Storage layer: scratch space, date-partitioned staging, stored tables and the warehouse."""
