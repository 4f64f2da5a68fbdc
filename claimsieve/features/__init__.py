"""Claim line, visit and provider features used by detectors, reports and models."""
