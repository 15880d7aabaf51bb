"""Typed reads of landing data: Parquet tables, CSV folders, JSON-lines folders."""
