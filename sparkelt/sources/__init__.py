"""Readers: catalog and Parquet tables, CSV, landed files, archives, HTTP."""
