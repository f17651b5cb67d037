"""Preconfigured runs of the individual ingestion steps."""
