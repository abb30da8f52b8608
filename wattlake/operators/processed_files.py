"""Parsing of extracted CSV files for staging. A file is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions import parsing
from wattlake.operators.staging import MAX_UNIT_LENGTH
from wattlake.schemas import TEXT, schema_of

# CSV header fields: date, hour, price, unit, and a duplicate date column found only in backup files.
LINE_SCHEMA = schema_of(
    fecha=TEXT, hora=TEXT, precio_kwh=TEXT, unidad=TEXT, fecha_str=TEXT
)
HEADERS = [",".join(LINE_SCHEMA.names[:-1]), ",".join(LINE_SCHEMA.names)]
MAX_DATE_LENGTH = 10
FILE_KEY = ["series_id", "run_date"]


def format_files(readings: DataFrame) -> DataFrame:
    """Serialize extracted daily readings to one four-column CSV per series and run date, in response order.

    Each file's lines come from a single response body, which bounds the size of the collected list.
    """
    line = F.concat_ws(
        ",", "price_date", "price_hour", F.coalesce("price", F.lit("")), "unit"
    ).alias("line")
    lines = F.sort_array(F.collect_list(F.struct("request_id", "seq", line)))["line"]
    files_df = readings.groupBy(*FILE_KEY).agg(
        F.concat_ws("\n", F.lit(HEADERS[0]), lines, F.lit("")).alias("csv_text")
    )
    return files_df.select(F.xxhash64(*FILE_KEY).alias("file_id"), "*")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each row's ``csv_text``. Split the result with ``get_staging_rows`` and ``get_rejected_files``.

    A file's lines are validated together before they are exploded, so no shuffle is needed.
    """
    lines = F.col("lines")
    header = F.get(lines, 0)
    reason = (
        F.when(F.col("csv_text").isNull(), "missing_file")
        .when(header.isNull() | ~header.isin(HEADERS), "bad_header")
        .otherwise(F.get(F.array_compact(F.transform("records", _rejection_reason)), 0))
    )
    is_valid = F.col("reason").isNull()
    return (
        files_df.withColumn("lines", F.array_remove(F.split("csv_text", r"\r?\n"), ""))
        .withColumn("header_fields", F.array_size(_split_csv_line(header)))
        .withColumn(
            "records",
            F.transform(
                F.transform(F.slice(lines, 2, F.array_size(lines)), _split_csv_line),
                _build_record,
            ),
        )
        .withColumn("reason", reason)
        .withColumn("csv_text", F.when(~is_valid, F.col("csv_text")))
        .select(
            *files_df.columns,
            "reason",
            F.posexplode_outer(F.when(is_valid, F.col("records"))).alias(
                "pos", "record"
            ),
        )
        .select(
            *files_df.columns,
            "reason",
            (F.col("pos") + 1).alias("line_no"),
            F.col("record.fields.fecha").alias("price_date"),
            F.col("record.fields.hora").try_cast("int").alias("price_hour"),
            parsing.parse_curated_price(F.col("record.fields.precio_kwh")).alias(
                "price"
            ),
            F.col("record.fields.unidad").alias("unit"),
        )
    )


def get_staging_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one row per data line of the accepted files. Dates remain strings and are validated during the merge."""
    return parsed_df.filter(F.col("line_no").isNotNull()).select(
        "file_id",
        "line_no",
        "series_id",
        "price_date",
        "price_hour",
        "price",
        "unit",
        "run_date",
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return missing and invalid files unchanged, each with its first validation error as ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "series_id", "run_date", "csv_text", "reason"
    )


def _build_record(values: Column) -> Column:
    fields = (
        F.nullif(F.get(values, index), F.lit("")).alias(name)
        for index, name in enumerate(LINE_SCHEMA.names)
    )
    return F.struct(
        F.struct(*fields).alias("fields"), F.array_size(values).alias("field_count")
    )


def _rejection_reason(record: Column) -> Column:
    fields = record["fields"]
    price = fields["precio_kwh"]
    return (
        F.when(record["field_count"] != F.col("header_fields"), "bad_field_count")
        .when(parsing.parse_integer(fields["hora"]).isNull(), "bad_hour")
        .when(
            price.isNotNull() & parsing.parse_curated_price(price).isNull(), "bad_price"
        )
        .when(F.length(fields["fecha"]) > MAX_DATE_LENGTH, "long_date")
        .when(F.length(fields["unidad"]) > MAX_UNIT_LENGTH, "long_unit")
    )


def _split_csv_line(line: Column) -> Column:
    return F.split(line, ",")
