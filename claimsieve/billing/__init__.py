"""Validate claims against the tariff, billing cycles and procedure code rules."""
