"""Reports on revenue, consumers and card accounts.

Transactions are pre-aggregated to one row per consumer and day, month or store before any join or sort by consumer.
This limits skew: even the most active consumer's row count is bounded by the number of periods or stores.
"""
