"""Queries that parse raw responses into typed rows."""
