"""Test that source mixing meets word-count targets, samples without replacement per epoch and is deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns
from wattlake.llm.kernels.drawing import multivariate_hypergeometric, permute_ranks
from wattlake.llm.mixing import assign_cyclic_weights, plan_mix, render_mix


def create_source_docs_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )


def generate_unique_words(doc_id, length):
    return "\n".join(f"{doc_id}:{position}" for position in range(length))


def test_rendered_mix_is_exact_disjoint_balanced_and_deterministic(spark, rng):
    sources = ["hot"] * 60 + ["a"] * 20 + ["Z"] * 5 + ["é"] * 20 + [None] * 20
    rows = [
        (doc_id, generate_unique_words(doc_id, rng.randrange(90)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (200, generate_unique_words(200, 5000), "hot"),
        (201, None, "a"),
        (202, "", "wordless"),
    ]
    docs = create_source_docs_df(spark, [*rows, rows[0], (None, "no id", "a")])
    options = {
        "weights": assign_cyclic_weights(docs, [3, 1, 2]),
        "total_share": 1.5,
        "block_words": 7,
        "shard_blocks": 8,
    }
    mix = plan_mix(docs, **options)

    counts_by_source = defaultdict(Counter)
    words_by_shard = defaultdict(list)
    for segment in render_mix(docs, mix).collect():
        assert segment.position == len(words_by_shard[segment.shard])
        words_by_shard[segment.shard] += segment.text.split("\n")
        counts_by_source[segment.source].update(
            (segment.epoch, word) for word in segment.text.split("\n")
        )
    targets = dict(collect_sorted_rows(mix.documents, "source", "target"))
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len((text or "").split()) for _, text, _ in rows)
    )
    for source, target in targets.items():
        assert (
            counts_by_source[source].total()
            == len(counts_by_source[source])
            == int(target + 0.5)
        )
        assert {epoch for epoch, _ in counts_by_source[source]} <= {0, 1}
    assert len(words_by_shard) > 256 and all(
        35 <= len(words) <= 56 for words in words_by_shard.values()
    )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), **options).pieces
    ) == collect_sorted_rows(mix.pieces)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"small": 10, "medium": 60, "large": 500, None: 400, "unweighted": 30}
    docs = create_source_docs_df(
        spark,
        [
            (size, generate_unique_words(size, size), source)
            for source, size in sizes.items()
        ],
    )
    weights_df = create_df(
        spark,
        "source string, weight double",
        [("small", 6), ("medium", 1), ("large", 2), (None, 1)],
    )
    targets = dict(
        collect_sorted_rows(plan_mix(docs, weights_df).documents, "source", "target")
    )
    assert targets == pytest.approx(
        {
            "small": 20,
            "medium": 120,
            "large": 860 * 2 / 3,
            None: 860 / 3,
            "unweighted": 0,
        }
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_source_docs_df(
        spark,
        [(1, "", source) for source in ["src2", None, "src10", "Src", "é", "src2"]],
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, [3, 1, 2]))) == {
        "Src": 3,
        "src10": 1,
        "src2": 2,
        "é": 3,
        None: 1,
    }


def test_handles_empty_input(spark):
    docs = create_source_docs_df(spark, [])
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert mix.documents.isEmpty() and render_mix(docs, mix).isEmpty()


@pytest.mark.parametrize("scale", [1, 10**10])
def test_draws_have_hypergeometric_moments(scale):
    rng = np.random.default_rng(1)
    counts = np.array([5, 0, 20, 75]) * scale
    draws = np.array(
        [multivariate_hypergeometric(rng, counts, 40 * scale) for _ in range(3000)]
    )
    proportions = counts / counts.sum()
    total = 100 * scale
    assert (
        (draws.sum(axis=1) == 40 * scale).all()
        and (0 <= draws).all()
        and (draws <= counts).all()
    )
    assert draws.mean(axis=0) == pytest.approx(0.4 * counts, rel=0.05)
    assert draws.var(axis=0) == pytest.approx(
        0.4 * 0.6 * total**2 / (total - 1) * proportions * (1 - proportions), rel=0.1
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutations_are_one_to_one(size):
    positions = permute_ranks(
        np.arange(size), np.full(size, size), np.full(size, 99, np.uint64)
    )
    assert sorted(positions) == list(range(size))
    assert size < 64 or abs(np.corrcoef(positions, np.arange(size))[0, 1]) < 0.4
