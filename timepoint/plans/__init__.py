"""Batch jobs that read inputs, apply operators and publish tables. All are safe to rerun."""
