"""Queries on cloud instances and their idle periods."""
