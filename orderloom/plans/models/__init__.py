"""Preconfigured model training runs."""
