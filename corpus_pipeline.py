"""Build a shuffled training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. Null text is
treated as an empty string, and empty input produces empty output. Rows with a null id and duplicate rows are dropped
during exact deduplication. Ties between duplicates are resolved by keeping the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import read_corpus
from wattlake.llm.decontamination import find_leaks
from wattlake.llm.exact_dedup import find_copies
from wattlake.llm.jaccard_join import link_similar
from wattlake.llm.mixing import render_mix
from wattlake.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    plan_training_mix,
)
from wattlake.scaling.scratch import keeps_only_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table in ``sf_dir`` and drop the documents it scores as toxic."""
    model = train_toxicity_model(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical after whitespace normalization."""
    canonical_df = find_copies(docs).filter("kept")
    return (
        docs.join(canonical_df, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    components_df = link_similar(
        docs, shingle_words=5, similarity=0.8, count_links=False
    )
    # The number of near-duplicates grows with the corpus, so use a sort-merge join instead of broadcasting them.
    return _exclude_documents(
        docs,
        components_df.filter(F.col("component_id") != F.col("doc_id")).hint("merge"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return _exclude_documents(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text segments, each with its shard and its position within that shard."""
    return render_mix(docs, plan_training_mix(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to the checkpoint directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply(docs, stage, sf_dir)
    return docs


@keeps_only_result
def _apply(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return docs.join(rejected_df, docs["doc_id"] == rejected_df["doc_id"], "left_anti")
