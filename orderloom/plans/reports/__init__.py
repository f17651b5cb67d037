"""Preconfigured sales, product, marketing and customer reports."""
