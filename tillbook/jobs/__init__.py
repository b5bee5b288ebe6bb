"""Idempotent batch jobs that write tables. Each is safe to interrupt and rerun."""
