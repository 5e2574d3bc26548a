"""Scheduled batch jobs. Each reads a data directory, writes tables to an output directory, and is safe to rerun."""
