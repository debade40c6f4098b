"""Validate incoming batches and merge them into the target tables."""
