"""Output tables for jobs. Every write is safe to retry, and an interrupted write loses no data."""
