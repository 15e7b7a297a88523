"""Batch jobs that publish tables. Each is atomic, idempotent and safe to restart."""
