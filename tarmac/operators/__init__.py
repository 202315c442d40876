"""Reusable DataFrame operators: exact rank statistics and box plots, top-k
per group, trend-model fitting, lookups, ranking and version selection."""
