"""Models that are trained on transactions, persisted, and applied as plain column expressions."""
