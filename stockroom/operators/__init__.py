"""Reusable DataFrame operators: keys, ranking, checks, lookups, statistics, graphs."""
