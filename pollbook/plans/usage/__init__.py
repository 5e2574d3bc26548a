"""Queries that maintain and validate the library snapshot and the playtime ledger."""
