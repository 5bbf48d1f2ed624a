"""Readers and writers for workbooks, Parquet tables and CSV exports."""
