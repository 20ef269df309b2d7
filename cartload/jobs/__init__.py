"""Batch jobs. Each takes its locations as arguments and is safe to rerun after a failure."""
