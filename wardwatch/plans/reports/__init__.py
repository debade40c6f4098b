"""Reports on the stored tables."""
