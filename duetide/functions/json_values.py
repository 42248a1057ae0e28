"""Strict JSON parsing into VARIANT values, with typed accessors."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from duetide.functions.evaluation import evaluate_once
from duetide.session import require_setting

# Patterns for an integer exceeding the maximum decimal precision, and the JSON tokens before it.
_LONG_INTEGER = r"-?[1-9][0-9]{38,}+(?![.eE]|\s*:)"
_OTHER_TOKEN = rf'[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_INTEGER})[-0-9][-+.0-9eE]*+'


def with_parsed_json(df: DataFrame, json_col: str, out_col: str) -> DataFrame:
    """Parse ``json_col`` into VARIANT ``out_col``; null unless it is exactly one valid JSON value.

    Duplicate keys resolve to the last value. Spark only supports this via a session setting; see
    ``require_setting``. Its parser rejects nesting deeper than about a thousand levels.
    """
    require_setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys")
    # Spark stops parsing after the first value, so it accepts trailing text. Force a full parse by
    # wrapping the input in an array that ends with a sentinel it cannot contain: its own hash.
    sentinel = xxhash64(json_col).cast("string")
    wrapped = concat(lit("["), col(json_col), lit(","), sentinel, lit("]"))
    is_fully_parsed = try_variant_get(out_col, "$[1]", "string") == sentinel
    value = when(is_fully_parsed, try_variant_get(out_col, "$[0]", "variant"))
    return df.withColumn(out_col, try_parse_json(wrapped)).withColumn(
        out_col, evaluate_once(value)
    )


def quote_long_integers(json_text: Column) -> Column:
    """Quote integers of 39 or more digits so the parser does not round them."""
    pattern = rf"\G((?:{_OTHER_TOKEN})*+)({_LONG_INTEGER})"
    quoted = regexp_replace(json_text, pattern, '$1"$2"')
    return when(json_text.rlike("[0-9][0-9]{38}"), quoted).otherwise(json_text)


def object_type(field_names: Iterable[str]) -> str:
    """Return the struct DDL to cast a VARIANT to, extracting ``field_names`` by exact match.

    The cast returns null for non-objects. A missing key becomes a SQL null, whereas a
    JSON null is preserved as a VARIANT value.
    """
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"


def string_value(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def string_or_digits(value: Column) -> Column:
    """Cast a JSON string or integer to a string, returning null for any other type."""
    # Integers wider than 64 bits are parsed as decimals with precision >= 19 and scale 0.
    type_pattern = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"
    return when(schema_of_variant(value).rlike(type_pattern), value.cast("string"))
