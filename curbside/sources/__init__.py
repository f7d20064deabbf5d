"""Scans and sinks: Parquet and CSV tables, message logs, binary point files and workbooks."""
