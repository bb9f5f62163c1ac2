"""Batch jobs that write to the store. Each job commits atomically."""
