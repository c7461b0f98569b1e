"""Readers and writers for Parquet tables, file trees, extracts, workbooks and job results."""
