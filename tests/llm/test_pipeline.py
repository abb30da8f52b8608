"""Test that each pipeline stage drops exactly the expected documents. The texts and the insult are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.building import create_arrow_table, collect_sorted_rows
from tests.llm.texts import generate_text, with_conflicting_columns
from wattlake.llm.corpus import TABLE_SCHEMAS, read_corpus
from wattlake.scaling.scratch import materialize

CLEAN = set(range(200))
TOXIC = set(range(200, 260))
EXACT_COPIES = {300, 301}
NEAR_COPIES = {310, 311}
LEAKS = {320}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(3)
    output_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = generate_text(rng, 25)
    texts = {doc_id: generate_text(rng, 80) for doc_id in CLEAN} | {
        0: None,
        1: generate_text(rng, 30_000),
    }
    texts |= {doc_id: f"{generate_text(rng, 60)} grubwit" for doc_id in TOXIC}
    texts |= {
        300: "",
        301: texts[2].replace(" ", "\n"),
        310: f"{texts[3]} more",
        311: f"so {texts[1]}",
    }
    texts[320] = f"{generate_text(rng, 50)} {benchmark_item}"
    rows = [
        (doc_id, text, None, [None, "web", "books"][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [*rows, rows[5], (None, "no id", "en", "web", 5)],
        "labels": [(doc_id, None, int(doc_id in TOXIC)) for doc_id in range(0, 260, 2)]
        + [(1, None, None)],
        "benchmark": [(1, benchmark_item), (2, None)],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            create_arrow_table(StructType.fromDDL(TABLE_SCHEMAS[name]), table_rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_doc_ids(docs):
    return {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = with_conflicting_columns(read_corpus(spark, corpus_dir, "documents"))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped_ids in zip(
        filter_stages, [TOXIC, EXACT_COPIES | {None}, NEAR_COPIES, LEAKS], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        assert (
            collect_doc_ids(docs) - collect_doc_ids(filtered_df) == expected_dropped_ids
        )
        docs = filtered_df
    assert docs.count() == len(CLEAN)
    word_count = sum(
        len(text.split())
        for (text,) in collect_sorted_rows(mix_stage(spark, docs, corpus_dir), "text")
    )
    assert word_count == pytest.approx(1.5 * (198 * 80 + 30_000), abs=2)


def test_end_to_end_run_mixes_only_clean_documents(spark, corpus_dir):
    output_ids = collect_doc_ids(corpus_pipeline.run(spark, corpus_dir))
    assert output_ids <= CLEAN and len(output_ids) > 150


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_handles_empty_input(spark, corpus_dir, stage):
    assert stage(
        spark, read_corpus(spark, corpus_dir, "documents").limit(0), corpus_dir
    ).isEmpty()
