"""Reports and models for player activity."""
