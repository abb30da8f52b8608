"""Queries that run each corpus operator on its full table in a data directory, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.chat import rotate_perspectives
from wattlake.llm.corpus import read_corpus, normalise_whitespace
from wattlake.llm.decontamination import find_leaks
from wattlake.llm.exact_dedup import find_copies
from wattlake.llm.jaccard_join import link_similar
from wattlake.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from wattlake.llm.pii.replacing import pseudonymise
from wattlake.llm.substring_dedup import remove_duplicate_substrings
from wattlake.llm.token_counts import count_tokens
from wattlake.llm.toxicity import ToxicityModel, fit_toxicity
from wattlake.llm.url_filter import Rule, learn_templates, url_path

TOXICITY_THRESHOLD = 0.5
TOKEN_LIMIT = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"

SURROGATE_KEY_SETTING = "spark.wattlake.surrogateSecret"
# This default key is public and only suitable for sample data. For real data, configure SURROGATE_KEY_SETTING.
PUBLIC_SURROGATE_KEY = "public key for sample data"

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
# Keywords that flag a page as gambling, pharma or adult spam.
SPAM_WORDS = r"(?i)\b(?:adult|bets|betting|casino|pills|poker|porn|viagra|xxx)\b"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the 20% holdout set."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    return pseudonymise(read_corpus(spark, data_dir, "documents"), key.encode())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 20+ words and return each document's word counts and remaining-text hash."""
    deduped = remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), window=20
    )
    digest = F.sha2(F.trim(normalise_whitespace("text")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_corpus(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked using ``URL_RULES``, falling back to learned path templates.

    A page is labelled bad if it contains a spam keyword, or if the document whose id ends its path is labelled toxic or
    low quality. It is labelled good if that document is labelled neither, and is otherwise unlabelled.
    """
    pages = read_corpus(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:/|\.html)?$", 1).try_cast(
        "long"
    )
    signals = pages.select(
        "url", doc_id.alias("doc_id"), F.col("html").rlike(SPAM_WORDS).alias("spam")
    )
    is_bad = F.when(F.col("spam"), True).otherwise(
        (F.col("toxic") == 1) | (F.col("quality") == 0)
    )
    labelled = signals.join(
        read_corpus(spark, data_dir, "labels"), "doc_id", "left"
    ).select("url", is_bad.alias("bad"))
    return learn_templates(labelled).judge(pages, URL_RULES)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return link_similar(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, similarity=0.85
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the maximum similarity."""
    docs = read_corpus(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    doc_stats = (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return doc_stats.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, along with its source's target."""
    plan = plan_training_mix(read_corpus(spark, data_dir, "documents"))
    sampled_counts = plan.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = plan.documents.join(sampled_counts, "doc_id", "left").fillna(
        {"taken": 0}
    )
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_copies(read_corpus(spark, data_dir, "documents")).drop("n_chunks")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on the training split. Non-toxic labels are only used to estimate the class prior."""
    train_docs = docs.filter(~_is_held_out())
    train_labels = labels.filter(~_is_held_out())
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(train_docs, train_labels.filter(F.col("toxic") == 1), prior)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, [3, 1, 2]), total_share=1.5, max_epochs=2
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
