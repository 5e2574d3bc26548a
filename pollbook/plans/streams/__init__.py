"""Queries that replay stored tables through the streams."""
