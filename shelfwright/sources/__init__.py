"""Readers and writers for CSV uploads, Parquet tables, ledgers and run reports."""
