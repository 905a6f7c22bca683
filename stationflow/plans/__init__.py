"""Batch jobs that modify a store. Each commits its writes atomically."""
