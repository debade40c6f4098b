"""Data quality checks on the stored tables that help explain anomalies in the reports."""
