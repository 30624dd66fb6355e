"""Data quality checks for feeds before a load and for the warehouse after it."""
