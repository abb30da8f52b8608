"""Parse raw response bodies into hourly price rows.

A body looks like ``{"indicator": {"values": [{"value": 101.5, "datetime": "...", "geo_id": 8741}]}}``.
Several rules apply to a body as a whole, such as which key holds the price. They are evaluated on the
parsed array before it is exploded, so extraction needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions import parsing
from wattlake.market import MAINLAND_GEO, PRICE_UNIT
from wattlake.operators import bodies

HTTP_OK = 200
ACCEPTED = "ok"

ELEMENT_SCHEMA = (
    "struct<value: string, price: string, datetime: string, geo_id: string>"
)


def parse_bodies(responses: DataFrame, element: str = ELEMENT_SCHEMA) -> DataFrame:
    """Add ``is_json``, ``has_indicator`` and ``elements``. Only bodies with status 200 are parsed."""
    return bodies.parse_values(responses, F.when(is_http_ok(), F.col("body")), element)


def is_http_ok() -> Column:
    """Check whether an attempt returned status 200. A null status (no response) counts as a failure."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def element_count() -> Column:
    """Return the number of elements found by ``parse_bodies``, or 0 for a malformed body."""
    return F.zeroifnull(F.array_size("elements"))


def validate_ranges(responses: DataFrame) -> DataFrame:
    """Add each range response's ``verdict``, ``element_count`` and, if it is accepted, ``price_key``."""
    verdict = (
        _structural_verdict()
        .when(~_has_key("value") & ~_has_key("price"), "no_price")
        .otherwise(ACCEPTED)
    )
    price_key = F.when(
        _is_accepted(), F.when(_has_key("value"), "value").otherwise("price")
    )
    return (
        parse_bodies(responses)
        .withColumn("verdict", verdict)
        .withColumns({"element_count": element_count(), "price_key": price_key})
    )


def extract_ranges(responses: DataFrame) -> DataFrame:
    """Extract hourly rows from range responses with lenient validation.

    Elements with an invalid datetime are dropped, as are elements for other geographies if the body has any
    ``geo_id``. ``price`` is null unless the value is numeric.

    Split the result with ``get_readings`` and ``get_rejected_responses``.
    """
    element = F.col("element")
    matches_geo = ~F.col("names_geos") | (
        bodies.extract_text(element["geo_id"]) == F.col("geo_code")
    )
    raw_price = F.when(F.col("price_key") == "value", element["value"]).otherwise(
        element["price"]
    )
    return (
        _explode_accepted(
            validate_ranges(responses).withColumn("names_geos", _has_key("geo_id"))
        )
        .filter(
            ~_is_accepted() | (matches_geo & parsing.is_datetime(element["datetime"]))
        )
        .select(
            *responses.columns,
            *_reading_columns(),
            parsing.parse_finite_double(bodies.extract_number(raw_price)).alias(
                "price"
            ),
        )
    )


def extract_days(responses: DataFrame) -> DataFrame:
    """Extract hourly rows from day responses with strict validation.

    One invalid datetime rejects the whole response. Each geography in a body becomes a separate series. The
    rows are ready for staging: ``price_date`` and ``price`` are strings, and ``price`` keeps its full precision
    until it is rounded for the curated table.

    Split the result with ``get_readings`` and ``get_rejected_responses``.
    """
    element = F.col("element")
    verdict = (
        _structural_verdict()
        .when(~_has_key("value"), "no_price")
        .when(
            F.exists("elements", lambda item: ~parsing.is_datetime(item["datetime"])),
            "bad_datetime",
        )
        .otherwise(ACCEPTED)
    )
    geo_code = F.coalesce(bodies.extract_text(element["geo_id"]), F.lit(MAINLAND_GEO))
    return (
        _explode_accepted(parse_bodies(responses).withColumn("verdict", verdict))
        .select(
            *responses.columns,
            *_reading_columns(),
            F.concat("indicator_code", F.lit(":"), geo_code).alias("series_id"),
            parsing.parse_utc_timestamp(element["datetime"]).alias("utc_time"),
            bodies.extract_number(element["value"]).alias("price"),
        )
        .withColumn("price_date", F.col("price_date").cast("string"))
    )


def get_readings(extracted: DataFrame) -> DataFrame:
    """Return the accepted hourly rows with their request columns and ``seq``, the element's index in the body."""
    return extracted.filter(_is_accepted()).drop("verdict", "body")


def get_rejected_responses(extracted: DataFrame) -> DataFrame:
    """Return the rejected responses with their original columns and ``verdict``."""
    # Relies on the extraction's column order: the response columns come first, followed by the verdict.
    response_columns = extracted.columns[: extracted.columns.index("verdict")]
    return extracted.filter(~_is_accepted()).select(*response_columns, "verdict")


def recover_times(responses: DataFrame) -> DataFrame:
    """Extract the date and hour by position from datetime strings that fail normal parsing.

    The date is the first ten characters and the hour the 12th and 13th. A string that ends before the
    minutes defaults to hour 0.
    """
    datetime_variant = F.col("element")["datetime"]
    raw_datetime = F.col("raw_datetime")
    datetime_text = datetime_variant.try_cast("string")
    is_string = (
        F.schema_of_variant(datetime_variant) == "STRING"
    ) & ~bodies.is_number_or_null(datetime_text)
    price_date = parsing.parse_iso_date(F.substring(raw_datetime, 1, 10))
    price_hour = F.when(F.length(raw_datetime) <= 13, 0).otherwise(
        parsing.parse_hour(F.substring(raw_datetime, 12, 2))
    )
    return (
        parse_bodies(responses.filter(is_http_ok()), "struct<datetime: variant>")
        .select("request_id", F.posexplode_outer("elements").alias("seq", "element"))
        .filter(~parsing.is_datetime(datetime_text) & is_string)
        .select("request_id", "seq", datetime_text.alias("raw_datetime"))
        .withColumns({"price_date": price_date, "price_hour": price_hour})
        .withColumn(
            "recovered",
            F.col("price_date").isNotNull() & F.col("price_hour").isNotNull(),
        )
    )


def _structural_verdict() -> Column:
    return (
        F.when(~is_http_ok(), "http_error")
        .when(~F.col("is_json"), "bad_json")
        .when(~F.col("has_indicator"), "no_indicator")
        .when(element_count() == 0, "no_values")
        .when(~_has_key("datetime"), "no_datetime")
    )


def _explode_accepted(validated: DataFrame) -> DataFrame:
    """Explode accepted responses to one row per ``element``. A rejected response keeps one row with its body."""
    elements = F.posexplode_outer(F.when(_is_accepted(), F.col("elements"))).alias(
        "seq", "element"
    )
    return validated.withColumn("body", F.when(~_is_accepted(), F.col("body"))).select(
        "*", elements
    )


def _reading_columns() -> list[Column]:
    datetime = F.col("element")["datetime"]
    return [
        F.col("verdict"),
        F.col("seq"),
        parsing.extract_local_date(datetime).alias("price_date"),
        parsing.extract_local_hour(datetime).alias("price_hour"),
        F.lit(PRICE_UNIT).alias("unit"),
    ]


def _is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def _has_key(key: str) -> Column:
    return F.exists("elements", lambda element: element[key].isNotNull())
