"""Corpus table schemas and column expressions for text processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def select_texts_with_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns``, treating null text as empty and dropping rows with a null id."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *columns).filter(
        F.col("doc_id").isNotNull()
    )


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
