"""Test the toxicity classifier, which uses positive-unlabelled (PU) learning. All insults are synthetic."""

import numpy as np
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wattlake.llm.toxicity import fit_toxicity, compute_risk_gradients

INSULTS = ["grubwit", "snarfhead", "блорк"]


def create_confirmed_df(spark, ids):
    return create_df(spark, "doc_id long", [(doc_id,) for doc_id in ids])


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    ]


def test_detects_toxic_texts_when_most_positives_are_unlabelled(spark, rng):
    toxic_texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS)} {generate_text(rng, 30)}"
        for _ in range(300)
    ]
    rows = [
        *enumerate(
            toxic_texts + [generate_text(rng, 60) for _ in range(700)] + EDGE_CASE_TEXTS
        ),
        (0, toxic_texts[0]),
        (None, "no id"),
    ]
    confirmed_df = create_confirmed_df(spark, [*range(100), 0, None, 5000])
    model = fit_toxicity(
        documents(spark, rows),
        confirmed_df,
        prior=0.3,
        max_confirmed=90,
        shard_rows=400,
    )

    held_out_texts = [
        f"{generate_text(rng, 40)} “{insult.upper()}!”" for insult in INSULTS
    ] + ["all grubwitted"]
    held_out_texts.append(f"{generate_text(rng, 100_000)} {' '.join(INSULTS * 400)}")
    assert min(score_texts(spark, model, held_out_texts)) > 0.5
    clean_scores = score_texts(
        spark, model, [generate_text(rng, 60) for _ in range(100)] + EDGE_CASE_TEXTS
    )
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.5


def test_detects_rare_terms_in_large_toxic_vocabulary(spark, rng):
    insults = ["".join(rng.choices("cfghjpqvwxyz", k=10)) for _ in range(130)]
    common_insults = insults[:100]
    rare_insults = insults[100:]
    toxic_texts = [
        f"{generate_text(rng, 10)} {insult}"
        for insult in common_insults * 30 + rare_insults * 20
    ]
    docs = documents(
        spark,
        enumerate(
            toxic_texts + [generate_text(rng, 11) for _ in range(3 * len(toxic_texts))]
        ),
    )
    model = fit_toxicity(
        docs, create_confirmed_df(spark, range(len(toxic_texts))), prior=0.25
    )

    assert (
        min(
            score_texts(
                spark,
                model,
                [f"{generate_text(rng, 10)} {insult}" for insult in insults],
            )
        )
        > 0.5
    )
    assert (
        max(score_texts(spark, model, [generate_text(rng, 11) for _ in range(100)]))
        < 0.5
    )


@pytest.mark.parametrize(
    "rows, ids", [([], [1]), ([(1, "text")], []), ([(1, None)], [1])]
)
def test_score_falls_back_to_prior_without_usable_training_data(spark, rows, ids):
    model = fit_toxicity(
        documents(spark, rows), create_confirmed_df(spark, ids), prior=0.2
    )
    assert score_texts(spark, model, [None, "text"]) == pytest.approx([0.2, 0.2])


@pytest.mark.parametrize("shift, is_corrected", [(0, False), (3, True)])
def test_non_negative_risk_gradients_match_finite_differences(shift, is_corrected):
    prior = 0.3
    margins = np.array([0.5, -0.2, 0.1, -1.0, 0.7]) + shift * np.array(
        [1, 1, -1, -1, -1]
    )

    def compute_objective(margins):
        positive_scores, unlabelled_scores = np.split(1 / (1 + np.exp(-margins)), [2])
        negative_class_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        assert (negative_class_risk < 0) == is_corrected
        return (
            -negative_class_risk
            if is_corrected
            else prior * (1 - positive_scores).mean() + negative_class_risk
        )

    numerical_gradients = [
        (compute_objective(margins + step) - compute_objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert np.concatenate(
        compute_risk_gradients(margins[:2], margins[2:], prior)
    ) == pytest.approx(numerical_gradients, rel=1e-4)
