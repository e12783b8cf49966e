"""Readers and writers: Parquet tables, CSV manifests and sheets, files, HTML."""
