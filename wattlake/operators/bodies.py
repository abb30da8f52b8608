"""Strict, lossless parsing of JSON bodies with Spark's built-in parser.

Spark's parser does not distinguish a missing key from a null or the string "1.5" from the number. It also converts
numbers to doubles and ignores trailing content after the first value. To work around this, each body is preprocessed
with a random tag that will not collide with its content. Numbers and nulls become tagged strings, and the body is
wrapped in an envelope with a tagged end marker that the parser must reach. For duplicate keys, the last value is kept.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.labels import concat_text

_TAG, _TEXT_TAG = (f"x{secrets.token_hex(6)}" for _ in range(2))
_NULL_SENTINEL = f"{_TAG}null"

# Both _NEXT_* patterns resume at the previous match and consume whole string literals, so they never match inside one.
_STRING_REST = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_NUMBER_OR_NULL = (
    rf'\G([^"\dn-]*+(?:"{_STRING_REST}[^"\dn-]*+)*+)({_NUMBER}|null)(?!\s*+:)'
)
_NEXT_TEXT_VALUE = rf'\G([^"]*+(?:"{_STRING_REST}\s*+:[^"]*+)*+)"({_STRING_REST})'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_values(df: DataFrame, body: Column, element_schema: str) -> DataFrame:
    """Parse ``body`` and add ``is_json``, ``has_indicator`` and ``elements`` (the ``indicator.values`` array or null).

    ``element_schema`` is the DDL type of an array element. Its string fields are null only if the key is missing;
    read them with ``extract_number`` or ``extract_text``. The few bodies that do not match the schema are reparsed
    one nesting level at a time.
    """
    body_schema = (
        f"struct<indicator: struct<values: array<{element_schema}>>, {_TAG}: boolean>"
    )
    wrapped_json = concat_text(
        f'{{"{_TAG}":[', F.col("tagged"), f',{{"{_TAG}":true}}]}}'
    )
    content = F.col("frame")[_TAG]
    matches_schema = F.col("frame")["mismatch"].isNull()
    has_end_marker = (F.array_size(content) == 2) & F.get(content, 1)[_TAG]
    indicator = F.when(has_end_marker, F.get(content, 0)["indicator"])
    first_pass_df = df.withColumn(
        "tagged", F.regexp_replace(body, _NEXT_NUMBER_OR_NULL, f'$1"{_TAG}$2"')
    ).withColumn(
        "frame",
        F.from_json(
            wrapped_json,
            f"{_TAG} array<{body_schema}>, mismatch string",
            _STRICT_JSON_OPTIONS,
        ),
    )

    def with_fallback(primary: Column, fallback: Column) -> Column:
        return F.when(matches_schema, primary).otherwise(fallback)

    return _parse_nested_json(
        first_pass_df, F.when(~matches_schema, F.col("tagged")), element_schema
    ).select(
        *df.columns,
        with_fallback(has_end_marker, F.col("root").isNotNull())
        .eqNullSafe(True)
        .alias("is_json"),
        with_fallback(indicator.isNotNull(), F.col("indicator").startswith("{"))
        .eqNullSafe(True)
        .alias("has_indicator"),
        with_fallback(indicator["values"], F.col("values")).alias("elements"),
    )


def extract_number(field: Column) -> Column:
    """Return the field's original numeric literal as a string, or null if it is not a JSON number."""
    return F.when(
        is_number_or_null(field) & (field != _NULL_SENTINEL),
        F.substr(field, F.lit(len(_TAG) + 1)),
    )


def extract_text(field: Column) -> Column:
    """Return the field's string or number as text, or null for a JSON null."""
    return F.when(field != _NULL_SENTINEL, F.replace(field, F.lit(_TAG)))


def is_number_or_null(field: Column) -> Column:
    """Return whether a parsed string field encodes a JSON number or null."""
    return field.startswith(_TAG)


def _parse_nested_json(df: DataFrame, body: Column, element_schema: str) -> DataFrame:
    """Parse a valid body level by level, adding ``root`` and ``indicator`` as strings and ``values`` as an array.

    All string values are tagged first, so only objects and arrays can start with a bracket.
    """

    def parse(json_col: Column, opening_bracket: str, schema: str) -> Column:
        return F.from_json(
            F.when(json_col.startswith(opening_bracket), json_col),
            schema,
            _STRICT_JSON_OPTIONS,
        )

    def parse_element(json_col: Column) -> Column:
        return F.from_json(
            F.when(json_col.startswith("{"), F.replace(json_col, F.lit(_TEXT_TAG))),
            element_schema,
        )

    wrapped_json = concat_text(
        "[",
        F.regexp_replace(body, _NEXT_TEXT_VALUE, f'$1"{_TEXT_TAG}$2'),
        f',"{_TAG}"]',
    )
    root = F.col("root")
    return (
        df.withColumn(
            "root", F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "root",
            F.when(
                (F.array_size(root) == 2) & (F.get(root, 1) == _TAG), F.get(root, 0)
            ),
        )
        .withColumn("indicator", parse(root, "{", "indicator string")["indicator"])
        .withColumn("values", parse(F.col("indicator"), "{", "values string")["values"])
        .withColumn(
            "values",
            F.transform(parse(F.col("values"), "[", "array<string>"), parse_element),
        )
    )
