"""Aggregation of hits into one risk score per provider, and metrics for tuning that score."""
