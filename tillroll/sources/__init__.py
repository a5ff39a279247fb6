"""Readers for workbooks, text exports and Parquet tables."""
