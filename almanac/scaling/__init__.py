"""Skew-tolerant joins, window calculations and graph algorithms."""
