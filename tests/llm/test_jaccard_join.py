"""Test the sketch-based Jaccard similarity join against a brute-force all-pairs comparison."""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.building import LOW_LIMITS_CONF, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    extract_words,
)
from wattlake.llm.jaccard_join import link_similar
from wattlake.llm.kernels.parity import compute_parity_sketches, compute_shingle_sets

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, size):
    words = extract_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_components_brute_force(texts, shingle_size, threshold_pct):
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            degrees[left_id], degrees[right_id] = (
                degrees[left_id] + 1,
                degrees[right_id] + 1,
            )
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize(
    "size, percent, tile, limits",
    [(4, 85, 200_000, {}), (5, 80, 400, LOW_LIMITS_CONF), (1, 50, 999, {})],
)
def test_components_and_link_counts_match_brute_force(
    spark, rng, settings, size, percent, tile, limits
):
    texts = []
    chained_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 120)
    for length in (6, 9, 14, 25, 40, 60, 90, 135, 200, 3000):
        base_text = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(2 + length // 30))
            for _ in range(12)
        ] + [base_text.title()]
    for _ in range(20):
        texts += [
            chained_text := apply_random_edits(rng, chained_text, 2),
            f"{boilerplate} {generate_text(rng, rng.randrange(40))}",
        ]
    texts += [
        " ".join(f"w{position}" for position in range(length))
        for length in range(1, 64)
    ]
    texts = assign_random_ids(rng, texts + EDGE_CASE_TEXTS * 2)
    with settings(limits):
        components_df = link_similar(
            documents(spark, texts.items()), size, percent / 100, tile
        )
    assert collect_sorted_rows(components_df) == find_components_brute_force(
        texts, size, percent
    )


def test_components_match_brute_force_when_connected_pairs_are_skipped(spark, rng):
    base_text = generate_text(rng, 150)
    texts = assign_random_ids(
        rng,
        [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(300)]
        + EDGE_CASE_TEXTS * 2,
    )
    components_df = link_similar(
        documents(spark, texts.items()), tile_shingles=3000, count_links=False
    )
    assert collect_sorted_rows(components_df) == [
        row[:3] for row in find_components_brute_force(texts, 5, 80)
    ]


def test_hamming_distance_never_exceeds_symmetric_difference(rng):
    for num_blocks in (1, 3, 40):
        base_text = generate_text(rng, 200)
        pair = [base_text, apply_random_edits(rng, base_text, 10)]
        left_sketch, right_sketch = compute_parity_sketches(
            *compute_shingle_sets(pa.array(pair), 4), np.full(2, num_blocks)
        ).reshape(2, -1)
        assert (
            0
            < np.bitwise_count(left_sketch ^ right_sketch).sum()
            <= len(get_shingles(pair[0], 4) ^ get_shingles(pair[1], 4))
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, rng):
    text = generate_text(rng, 104)
    components_df = link_similar(
        documents(spark, [(1, text), (1, text), (2, f"{text} more"), (None, text)])
    )
    assert collect_sorted_rows(components_df) == [(1, 100, 1, 1), (2, 101, 1, 1)]
    assert link_similar(documents(spark, [])).isEmpty()
