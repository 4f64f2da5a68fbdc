"""End-to-end jobs that read input tables and publish results."""
