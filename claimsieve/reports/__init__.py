"""Exact and approximate descriptive reports on the claims."""
