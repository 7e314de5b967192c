"""Strict JSON parsing.

On its own, ``from_json`` ignores trailing text after the first value and coerces numbers to strings
where the schema expects a string. Ingestion must reject both cases.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    schema_of_variant,
    transform,
    when,
)

# Randomly generated on each run so that it cannot collide with input data.
_END_SENTINEL = uuid4().hex


def parse_object(text: Column, object_type: str, *, single_quotes: bool) -> Column:
    """Parse ``text`` as a struct or map type, returning null unless it is exactly one JSON object.

    The text is wrapped in an outer object and followed by a sentinel key. The sentinel is the
    second and last entry only if the text is a single, complete value.
    """
    parsed = from_json(
        concat(lit('{"entries":{"value":'), text, lit(f',"{_END_SENTINEL}":null}}}}')),
        f"entries map<string, {object_type}>, corrupt string",
        {
            "allowSingleQuotes": str(single_quotes).lower(),
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "corrupt",
        },
    )

    def extract_value(wrapper: Column) -> Column:
        has_expected_keys = map_keys(wrapper["entries"]) == lit(
            ["value", _END_SENTINEL]
        )
        return when(
            wrapper["corrupt"].isNull() & has_expected_keys, wrapper["entries"]["value"]
        )

    # Bind the result to a lambda variable so the text is parsed once, not once per reference.
    return get(transform(array(parsed), extract_value), 0)


def is_number_or_null(value: Column | str) -> Column:
    """Check whether a variant is a JSON number, a JSON null or missing."""
    return _variant_type(value).rlike("^(VOID|BIGINT|DOUBLE|DECIMAL)")


def is_string_lists_or_null(value: Column | str) -> Column:
    """Check whether a variant is an array of string arrays, allowing nulls at every level."""
    return _variant_type(value).isin(
        "VOID", "ARRAY<VOID>", "ARRAY<ARRAY<VOID>>", "ARRAY<ARRAY<STRING>>"
    )


def as_string_list(value: Column) -> Column:
    """Cast a variant to a string array, returning null unless it is an array of only strings."""
    strings = value.try_cast("array<string>")
    is_string_array = _variant_type(value).isin("ARRAY<VOID>", "ARRAY<STRING>")
    return when(is_string_array & forall(strings, isnotnull), strings)


def _variant_type(value: Column | str) -> Column:
    return coalesce(schema_of_variant(value), lit("VOID"))
