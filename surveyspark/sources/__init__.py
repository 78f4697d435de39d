"""Scans and sinks: raw release tables, fixed-width text, layout programs, Parquet and CSV."""
