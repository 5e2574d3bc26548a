"""Models trained on stored historical data. Each uses only rows before its cutoff, so it can be backtested."""
