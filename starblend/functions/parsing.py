"""Strict parsing of JSON lines and of the numbers and dates in feeds.

Spark's JSON reader is permissive: it can't distinguish a missing field from a null one and coerces numbers to
strings. A VARIANT preserves both distinctions, so each line is parsed as a VARIANT before its fields are cast.
Every `*_value` function returns null for invalid input instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"\A-?[0-9]+\z"
_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_decimal(text: Column) -> Column:
    """Parse text like `-4.5` or `4` as a double. Return null for exponents, `NaN` or surrounding whitespace."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_json_object(line: Column) -> Column:
    """Parse a line's top-level fields into a map of VARIANTs. Return null unless it is exactly one JSON object.

    Spark stops reading after the first JSON value and silently ignores trailing text. To detect it, the line is
    wrapped in an array that ends with the line's own hash, a sentinel that trailing text can't forge.
    """
    sentinel = xxhash64(line).cast("string")
    parsed = try_parse_json(concat(lit("["), line, lit(","), sentinel, lit("]")))

    def extract_object(array: Column) -> Column:
        has_sentinel = try_variant_get(array, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(array, "$[0]", "map<string,variant>"))

    # Bind `parsed` to a lambda variable; referencing it twice directly would parse the line twice.
    return transform(F.array(parsed), extract_object)[0]


def _try_cast_string(value: Column) -> Column:
    return value.try_cast("string")


def string_value(value: Column) -> Column:
    """Extract the unescaped value of a JSON string."""
    return when(schema_of_variant(value) == "STRING", _try_cast_string(value))


def number_value(value: Column) -> Column:
    """Parse a JSON number or a quoted plain decimal as a double."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    ).otherwise(parse_decimal(string_value(value)))


def bigint_value(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer with no fractional part or exponent."""
    is_integer = (schema_of_variant(value) == "BIGINT") | string_value(value).rlike(
        _PLAIN_INTEGER
    )
    return when(is_integer, value.try_cast("bigint"))


def int_value(value: Column) -> Column:
    """Parse a quoted or unquoted 32-bit integer with no fractional part or exponent."""
    return bigint_value(value).try_cast("int")


def date_value(value: Column) -> Column:
    """Parse a string containing a valid date, with or without leading zeros."""
    return when(
        string_value(value).rlike(_YEAR_MONTH_DAY),
        _try_cast_string(value).try_cast("date"),
    )


def parse_slot_counts(value: Column, line: Column, field_name: str) -> Column:
    """Parse a JSON object of integers or nulls into `(slot, n)` entries, preserving key order.

    A VARIANT sorts its keys, so the original order is recovered by reparsing `field_name` from the raw line.
    """
    counts = value.try_cast("map<string,variant>")
    is_valid = forall(
        map_values(counts), lambda n: _is_null(n) | bigint_value(n).isNotNull()
    )
    ordered_counts = from_json(line, f"`{field_name}` map<string,string>")[field_name]
    entries = transform(
        map_entries(ordered_counts),
        lambda entry: struct(
            entry["key"].alias("slot"), entry["value"].try_cast("bigint").alias("n")
        ),
    )
    return when(is_valid, entries)


def _is_null(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def is_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON null."""
    return ~_is_null(value)
