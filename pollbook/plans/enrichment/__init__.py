"""Queries that refresh, summarise and classify repositories."""
