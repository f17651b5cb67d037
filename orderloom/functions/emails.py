"""Column expressions for masked email aliases, which the upstream formats as `<address>-<token><suffix>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column
from orderloom.functions.text import blank_to_null, fill_null_text

# Matches an address without hyphens or whitespace, followed by a hyphen and at least one token character.
_EMBEDDED_EMAIL_PATTERN = r"(?sU)\A([^\s-]+@[^\s-]+)-."


def is_masked(email: ColumnOrName, suffix: str) -> Column:
    """Return whether an email is a masked alias. The suffix is matched exactly."""
    return as_column(email).endswith(suffix)


def extract_candidate_email(email: ColumnOrName, suffix: str) -> Column:
    """Extract the address embedded in an alias; null if the email is not masked or a hyphen makes it ambiguous."""
    without_suffix = F.left(email, F.length(email) - len(suffix))
    address = blank_to_null(
        F.regexp_extract(without_suffix, _EMBEDDED_EMAIL_PATTERN, 1)
    )
    return F.when(is_masked(email, suffix), address)


def email_changed(current: ColumnOrName, incoming: ColumnOrName) -> Column:
    """Return whether `incoming` differs from `current`, ignoring case."""
    return F.lower(fill_null_text(current, "")) != F.lower(incoming)


def email_match_key(email: ColumnOrName, suffix: str) -> Column:
    """Build a match key shared by an address and its aliases by lowercasing and removing any token and suffix."""
    lowercase_email = F.lower(email)
    without_token = F.regexp_replace(lowercase_email, r"-[^-]*\z", "")
    return F.when(is_masked(lowercase_email, suffix.lower()), without_token).otherwise(
        lowercase_email
    )
