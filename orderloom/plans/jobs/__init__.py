"""Preconfigured runs of the jobs that modify the store."""
