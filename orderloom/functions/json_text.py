"""Strict JSON parsing for cases where `from_json` alone is too permissive."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The sentinel key is random so that input cannot spoof it. It never appears in the output.
_END_SENTINEL = secrets.token_hex(16)


def parse_object(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as a struct or map; null unless it is exactly one complete JSON object matching `data_type`.

    `from_json` ignores any content after the first value, so the text is wrapped in an envelope before parsing.
    The envelope has exactly its two sentinel keys only if the text has no trailing content and no unmatched
    closing brackets.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"entries":{{"{_END_SENTINEL}":['),
            text,
            F.lit(f'],"{_END_SENTINEL}-end":[]}}}}'),
        ),
        f"entries map<string, array<{data_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        objects = F.get(F.map_values(parsed["entries"]), 0)
        has_expected_keys = F.map_keys(parsed["entries"]) == F.lit(
            [_END_SENTINEL, f"{_END_SENTINEL}-end"]
        )
        return F.when(
            has_expected_keys & parsed["corrupt"].isNull() & (F.size(objects) == 1),
            F.get(objects, 0),
        )

    # Bind the envelope to a lambda variable so that its four references share a single parse.
    return F.transform(F.array(envelope), unwrap_envelope)[0]


def infer_field_types(text: ColumnOrName) -> Column:
    """Infer the JSON type of each top-level field, as an array of (field_name, json_type) structs.

    Returns null unless the text is exactly one complete object. For duplicate keys, the last value is used.

    Spark returns the string "1" and the number 1 as the same text. To distinguish them, a space is inserted after
    every quote. Strings gain a leading space, spaces after closing quotes are ignored, and keys are then unpadded.
    """
    quote, padded_quote = F.lit('"'), F.lit('" ')
    fields = parse_object(F.replace(text, quote, padded_quote), "map<string, string>")

    def describe_field(entry: Column) -> Column:
        name = F.replace(F.substr(entry["key"], F.lit(2)), padded_quote, quote)
        return F.struct(
            name.alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    return F.transform(
        F.transform(F.array(fields), _deduplicate_entries)[0], describe_field
    )


def _deduplicate_entries(fields: Column) -> Column:
    keys = F.map_keys(fields)
    last_entry_per_key = F.filter(
        F.reverse(F.map_entries(fields)),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), last_entry_per_key
    ).otherwise(F.map_entries(fields))


def _infer_json_type(padded_value: Column) -> Column:
    return (
        F.when(padded_value.isNull(), "null")
        .when(padded_value.startswith(" "), "string")
        .when(padded_value.startswith("{"), "object")
        .when(padded_value.startswith("["), "array")
        .when(padded_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def extract_field_json(object_text: ColumnOrName, field: str) -> Column:
    """Extract a field from a JSON object as JSON text. Unlike `get_json_object`, this keeps strings quoted."""
    variant_json = F.to_json(F.from_json(object_text, f"`{field}` variant")[field])
    # Fall back to `get_json_object` because a variant cannot hold an object with duplicate keys.
    return F.coalesce(variant_json, F.get_json_object(object_text, f"$.{field}"))


def field_count(text: ColumnOrName) -> Column:
    """Count the distinct top-level keys in JSON text; null if it is not an object."""
    return F.array_size(F.array_distinct(F.json_object_keys(text)))
