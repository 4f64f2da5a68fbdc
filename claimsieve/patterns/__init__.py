"""Billing pattern analysis: density-based clustering of providers by revenue mix."""
