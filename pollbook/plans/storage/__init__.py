"""Queries that create, replace, export and validate stored tables."""
