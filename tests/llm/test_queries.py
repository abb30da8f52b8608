"""Test the corpus queries on the sample datasets."""

import os
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows
from wattlake.llm import queries, statements
from wattlake.llm.corpus import read_corpus


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, statements.EXACT_DUPLICATES_SQL),
        (queries.substring_dedup, statements.REPEATED_WINDOWS_SQL),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, sample_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_toxicity_model_is_accurate_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        collect_sorted_rows(labelled_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_token_counts(spark, sample_dir, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    result = collect_sorted_rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert result == [(doc_id, count, count > 1024) for doc_id, count in counts.items()]


def test_replaces_all_pii_and_preserves_other_text(spark, sample_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b[\da-f]{40}\b|\d{16}"
    )
    pii_values = {
        value for text in texts.values() for value in pii_pattern.findall(text)
    }
    masked_texts = dict(
        collect_sorted_rows(queries.pii_surrogates(spark, sample_dir), "doc_id", "text")
    )
    assert pii_values and not any(
        value in text for value in pii_values for text in masked_texts.values()
    )
    assert all(
        pii_pattern.split(masked_texts[doc_id]) == pii_pattern.split(text)
        for doc_id, text in texts.items()
    )


def test_flags_documents_containing_benchmark_items(spark, sample_dir, texts):
    items = [
        item.upper()
        for (item,) in collect_sorted_rows(
            read_corpus(spark, sample_dir, "benchmark"), "text"
        )
    ]
    expected = [
        (doc_id, any(item in text.upper() for item in items))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_mix_meets_source_targets(spark, sample_dir, texts):
    mix_df = queries.source_mix(spark, sample_dir)
    assert collect_sorted_rows(mix_df, "doc_id", "size") == [
        (doc_id, len(text.split())) for doc_id, text in texts.items()
    ]
    assert mix_df.filter("taken > 2 * size").isEmpty()
    source_totals = collect_sorted_rows(
        mix_df.groupBy("source", "target").agg(F.sum("taken"))
    )
    assert all(
        abs(sampled_words - target) <= 0.5 for _, target, sampled_words in source_totals
    )


def test_url_verdicts_block_spam_without_matching_rule(spark):
    verdicts_df = queries.url_verdicts(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    ).filter("rule IS NULL")
    is_spam = F.col("host").rlike(queries.SPAM_WORDS)
    assert collect_sorted_rows(
        verdicts_df.select(is_spam.alias("spam"), "verdict").distinct()
    ) == [(False, "allow"), (True, "block")]


def test_loss_span_count_matches_non_system_turn_count(spark, sample_dir):
    loss_span_count = (
        queries.chat_perspectives(spark, sample_dir)
        .agg(F.sum(F.size("loss_spans")))
        .first()[0]
    )
    assert (
        loss_span_count
        == read_corpus(spark, sample_dir, "conversations")
        .filter("role != 'system'")
        .count()
    )
