"""Builders for small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

VOCABULARY = [
    onset + vowel + suffix
    for onset in "bdkmsñ"
    for vowel in "aeiouü"
    for suffix in ["", "l", "ra", "ntesimo"]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    " one ",
    "one two",
    "one\x0btwo",
    "one\u00a0two\x1fthree\x00four",
    "É 日本語 😀 e\u0301",
    "é 日本語 😀 e\u0301",
    "echo " * 300,
    "x" * 300_000,
    "x" * 299_999 + "y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "start size shard key count band hash score kind mentions host template speaker part weight pieces".split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Return the texts keyed by unique, non-contiguous random IDs, which may be negative."""
    return dict(
        zip(rng.sample(range(-(10**12), 10**12, 1000), len(texts)), texts, strict=True)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("unrelated")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", list(rows)).repartition(3)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
