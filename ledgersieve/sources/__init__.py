"""Readers and writers for Parquet tables, CSV and JSON deliveries, policies, results and state."""
