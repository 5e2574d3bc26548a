"""DataFrame operators. They never read the system clock or hard-code storage paths; jobs supply times and paths."""
