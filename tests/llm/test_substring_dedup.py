"""Test automaton-based substring deduplication against a brute-force sliding-window scan."""

import pytest

from tests.building import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    extract_words,
)
from wattlake.llm.substring_dedup import remove_duplicate_substrings


def find_removed_brute_force(texts, window):
    seen, removed_positions = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions[doc_id] = extract_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed_positions


@pytest.mark.parametrize(
    "window, shard_bytes", [(20, 1 << 22), (20, 100_000), (3, 1 << 20)]
)
def test_removed_words_match_brute_force(spark, rng, window, shard_bytes):
    base_text = generate_text(rng, 400)
    boilerplate = generate_text(rng, 20)
    long_text = generate_text(rng, 40_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, rng.randrange(40))}\n{boilerplate}\t{generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", weights=[9, 1], k=200)) for _ in range(5)]
    texts += [
        " ".join(boilerplate.split()[:19]),
        long_text,
        apply_random_edits(rng, long_text, 30),
    ]
    texts += [f"{boilerplate} {'w' * 1_200_000}"] * 2
    texts = assign_random_ids(rng, texts + EDGE_CASE_TEXTS * 2)
    expected = find_removed_brute_force(texts, window)

    rows = remove_duplicate_substrings(
        documents(spark, texts.items()), window, shard_bytes
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed_positions = (
            extract_words(texts[row.doc_id]),
            expected[row.doc_id],
        )
        assert {
            position for span in row.removed for position in range(*span)
        } == removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert extract_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, [(1, "a b c"), (2, " x\ty\na  b\nc z\n\nend\n")]), window=3
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\ty\nz\n\nend\n"),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b")]), window=2
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (2, ""),
    ]
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
