"""Batch jobs that write tables. Each is safe to interrupt and restart at any point."""
