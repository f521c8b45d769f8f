"""Readers for table exports, the metric store, the job database and CSV files."""
