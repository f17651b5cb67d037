"""Ingestion logic, implemented as DataFrame transformations and run by the `jobs` package."""
