"""Preconfigured audits of the store and the landed input."""
