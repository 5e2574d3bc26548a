"""Queries on ranked lists and their history."""
