"""Test that chunk-based deduplication groups texts if and only if they match after whitespace normalization."""

import hashlib
import re

import pytest

from tests.building import LOW_LIMITS_CONF, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, assign_random_ids, generate_text
from wattlake.llm.exact_dedup import find_copies, with_chunks


def generate_sentences(rng, count):
    return [f"{generate_text(rng, 6)}. " for _ in range(count)]


@pytest.mark.parametrize("hash_bits, limits", [(64, {}), (1, LOW_LIMITS_CONF)])
def test_groups_exact_duplicates_despite_hash_collisions(
    spark, rng, settings, hash_bits, limits
):
    sentences = generate_sentences(rng, 60)
    variants = [
        sentences,
        sentences[::-1],
        sentences[:-1],
        sentences + sentences,
        [sentence.replace(" ", " \r\n") for sentence in sentences],
    ]
    texts = assign_random_ids(
        rng,
        [*map("".join, variants), *EDGE_CASE_TEXTS, *generate_sentences(rng, 30)] * 2
        + ["hot copy"] * 50,
    )
    normalized_texts = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    expected = []
    for doc_id, text in sorted(normalized_texts.items()):
        group = [
            other_id
            for other_id in normalized_texts
            if normalized_texts[other_id] == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, min(group), len(group), doc_id == min(group), digest))

    with settings(limits):
        duplicates_df = find_copies(
            documents(spark, texts.items()), pieces_per_chunk=2, hash_bits=hash_bits
        )
    assert collect_sorted_rows(duplicates_df.drop("n_chunks")) == expected


def test_chunks_reconstruct_text_and_are_stable_under_edits(spark, rng):
    sentences = generate_sentences(rng, 300)
    texts = [
        "".join(sentences),
        "".join(["A new beginning. ", *sentences]),
        "z" * 100_000,
    ]
    chunked_df = with_chunks(
        documents(spark, enumerate(texts)).select("doc_id", "text"), 4
    )
    chunks = [
        doc_chunks
        for _, doc_chunks in collect_sorted_rows(chunked_df, "doc_id", "chunks")
    ]
    assert list(map("".join, chunks)) == texts
    assert len(chunks[0]) > 40 and len(set(chunks[0]) - set(chunks[1])) <= 2
    assert max(map(len, chunks[2])) <= 16 * 256


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    duplicates_df = find_copies(documents(spark, [(1, "a"), (1, "a"), (None, "a")]))
    assert (
        collect_sorted_rows(duplicates_df, "doc_id", "keep_id", "group_size")
        == [(1, 1, 2)] * 2
    )
    assert find_copies(documents(spark, [])).isEmpty()
