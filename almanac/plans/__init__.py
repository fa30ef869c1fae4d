"""Restartable jobs that chain the operators and commit their results to a warehouse."""
