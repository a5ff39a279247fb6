"""Retail invoice ingestion, warehouse, marts and models on Apache Spark."""
