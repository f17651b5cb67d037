"""Helpers for null and empty strings. Values are not trimmed or case-folded, so upstream labels are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor an empty string."""
    return F.coalesce(*map(blank_to_null, columns))


def fill_null_text(text: ColumnOrName, default: str) -> Column:
    """Replace null with `default`."""
    return F.coalesce(text, F.lit(default))


def display_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the non-empty name parts with a space, returning an empty string if both are missing."""
    return F.concat_ws(" ", blank_to_null(first_name), blank_to_null(last_name))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all non-digit characters from a phone or document number."""
    return F.regexp_replace(text, "[^0-9]+", "")
