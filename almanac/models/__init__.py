"""Predictive models trained on historical runs and releases."""
