"""Batch jobs that write to storage. Each is safe to rerun after an interruption."""
