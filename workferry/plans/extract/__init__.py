"""Ingest the tracker's tables into Spark from a live database or its CSV dumps."""
