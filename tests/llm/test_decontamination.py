"""Test benchmark leak detection against a brute-force search that fingerprints and verifies every window."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from wattlake.llm.decontamination import find_leaks
from wattlake.llm.kernels.simhash import HammingIndex
from wattlake.llm.kernels.words import split_terms


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", list(rows))
    )


def weighted_shingles(text):
    words, (hashes, _) = text.split(), split_terms(pa.array([text])).shingles(5)
    weights = [
        sum(min(12, len(word.encode())) for word in words[start : start + 5])
        for start in range(len(hashes))
    ]
    return list(zip(hashes.tolist(), weights, strict=True))


def simhash(shingles):
    return sum(
        1 << bit
        for bit in range(64)
        if sum(
            weight * (shingle_hash >> bit & 1 or -1)
            for shingle_hash, weight in shingles
        )
        > 0
    )


def find_best_window(text, item_shingles):
    for start in range(max(1, len(text) - len(item_shingles) + 1)):
        window = text[start : start + len(item_shingles)]
        overlap_weight = sum(
            weight
            for _, weight in (Counter(window) & Counter(item_shingles)).elements()
        )
        similarity = (
            2 * overlap_weight / sum(weight for _, weight in window + item_shingles)
        )
        if similarity >= 0.8:
            yield start, (
                simhash(window) ^ simhash(item_shingles)
            ).bit_count(), similarity


def find_leaks_brute_force(texts, items):
    items = [weighted_shingles(item) for item in items]
    return [
        (doc_id, item_id, *max(windows, key=lambda window: window[2]))
        for doc_id, text in enumerate(map(weighted_shingles, texts))
        for item_id, item in enumerate(items)
        if (windows := list(find_best_window(text, item)))
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_leaks_match_brute_force(spark, rng, block_bytes):
    items = [generate_text(rng, rng.choice([9, 20, 21, 40, 70])) for _ in range(12)]
    leaked_items = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(4)) for _ in range(80)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {item} {generate_text(rng, rng.randrange(3))}"
        for item in leaked_items
    ] + leaked_items[:20]
    expected = find_leaks_brute_force(texts, items)
    assert sum(similarity < 1 for *_, similarity in expected) > 10
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(leaks_df) == expected


def test_finds_edited_items_with_large_hamming_distance(spark, rng):
    # The benchmark items and their edits are synthetic.
    items = [generate_text(rng, 32) for _ in range(6)]
    texts = [
        " ".join([*words[:i], "x", *words[i + 1 :]])
        for words in map(str.split, items)
        for i in range(32)
    ]
    expected = find_leaks_brute_force(texts, items)
    assert sum(distance > 14 for *_, distance, _ in expected) > 5
    assert (
        collect_sorted_rows(
            find_leaks(
                documents(spark, enumerate(texts)),
                create_benchmark_df(spark, enumerate(items)),
            )
        )
        == expected
    )


def test_handles_items_with_shared_or_repeated_shingles(spark, rng):
    # The benchmark items and their edits are synthetic.
    prefix = generate_text(rng, 30)
    repeated_phrase = generate_text(rng, 3)
    items = [f"{prefix} {generate_text(rng, length)}" for length in (1, 4, 4, 20)]
    items += [
        " ".join([repeated_phrase] * repeats + [generate_text(rng, 2)])
        for repeats in (4, 9, 9)
    ]
    texts = [
        apply_random_edits(
            rng, f"{rng.choice(items)} {rng.choice(items)}", rng.randrange(4)
        )
        for _ in range(60)
    ] + [prefix]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), create_benchmark_df(spark, enumerate(items))
    )
    assert collect_sorted_rows(leaks_df) == find_leaks_brute_force(texts, items)


def test_finds_reformatted_and_embedded_items_without_false_positives(spark, rng):
    item = generate_text(rng, 30) + " straße"
    contaminated_texts = [
        item.upper(),
        "“" + item.replace(" ", ",\n") + "”",
        f"{generate_text(rng, 200_000)} {item}",
    ]
    clean_texts = [
        " ".join(item.split()[:12]),
        " ".join(reversed(item.split())),
        "yes no maybe",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, "?!"),
            (4, "Yes no"),
            (None, "unnumbered"),
        ],
    )
    rows = [
        *enumerate(contaminated_texts + clean_texts),
        (0, contaminated_texts[0]),
        (None, item),
        (90, "yes, no"),
        (91, "unnumbered"),
    ]
    actual = collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark_df),
        "doc_id",
        "item_id",
        "start",
        "similarity",
    )
    assert actual == [
        (0, 1, 0, 1),
        (1, 1, 0, 1),
        (2, 1, 200_000, 1),
        (90, 4, 0, 1),
        (91, None, 0, 1),
    ]


@pytest.mark.parametrize("radius", [0, 4, 9, 14])
def test_hamming_index_finds_all_fingerprints_within_radius(rng, radius):
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    probes = [
        fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2)))
        for fingerprint in fingerprints * 5
    ]
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).within_radius(
        np.array(probes, np.uint64)
    )
    distances = [
        (i, j, (probes[i] ^ fingerprints[j]).bit_count())
        for i in range(1000)
        for j in range(200)
    ]
    assert list(zip(*matches, strict=True)) == [
        pair for pair in distances if pair[2] <= radius
    ]


def test_handles_empty_input(spark):
    assert find_leaks(
        documents(spark, []), create_benchmark_df(spark, [(1, "a b c d e")])
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, "a b c d e")]), create_benchmark_df(spark, [])
    ).isEmpty()
