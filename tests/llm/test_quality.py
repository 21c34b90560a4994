"""Test the CRF against exhaustive label enumeration, and the classifier on held-out texts."""

import random
from itertools import product

import numpy as np
import pytest

from ledgersieve.llm import quality
from ledgersieve.llm.crf import Chains, Field
from ledgersieve.llm.quality import train_quality_model
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import values


def compute_labelling_weights(crf: Field, features: np.ndarray) -> dict[tuple, float]:
    padded = np.pad(features, ((1, 1), (0, 0)), mode="edge")
    emissions = sum(
        padded[offset : offset + len(features)] @ crf.evidence[:, offset]
        for offset in range(3)
    )
    return {
        labels: np.exp(
            emissions @ labels + crf.transitions[labels[:-1], labels[1:]].sum()
        )
        for labels in product((0, 1), repeat=len(features))
    }


def test_marginals_and_gradients_match_enumeration():
    rng = np.random.default_rng(3)
    crf = Field(rng.normal(size=(3, 3)), rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(size, 3)) for size in (1, 6, 2, 9, 1)]
    labels = [rng.integers(2, size=len(seq)) for seq in sequences]
    chains = Chains(
        np.vstack(sequences),
        np.concatenate([np.arange(len(seq)) == 0 for seq in sequences]),
    )

    weights = [compute_labelling_weights(crf, seq) for seq in sequences]
    expected = [np.average(list(w), axis=0, weights=list(w.values())) for w in weights]
    assert crf.marginals(chains) == pytest.approx(np.concatenate(expected))

    direction = Field(rng.normal(size=(3, 3)), rng.normal(size=(2, 2)))

    def compute_loss(step: float) -> float:
        perturbed_crf = Field(
            *(weight + step * delta for weight, delta in zip(crf, direction))
        )
        perturbed_weights = (
            compute_labelling_weights(perturbed_crf, seq) for seq in sequences
        )
        return sum(
            np.log(sum(w.values()) / w[tuple(observed)])
            for w, observed in zip(perturbed_weights, labels)
        )

    gradients = crf.gradients(chains, np.concatenate(labels))
    slope = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, direction)
    )
    assert slope == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def generate_text(rng: random.Random, is_clean: bool, num_lines: int) -> str:
    """Generate plain sentences if `is_clean`, otherwise deliberately corrupted lines."""
    corrupt = rng.choice(
        [" | ".join, "### ".join, lambda words: f"{words[0]} " * len(words)]
    )
    word_lists = (generate_words(rng, rng.randint(6, 40)) for _ in range(num_lines))
    return "\n".join(
        " ".join(words).capitalize() + "." if is_clean else corrupt(words)
        for words in word_lists
    )


def test_classifies_held_out_texts_and_lines(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, i % 3 > 0, rng.randint(1, 6)) for i in range(300)]
    mixed_text = generate_text(rng, True, 30) + "\n\n" + generate_text(rng, False, 10)
    texts += [mixed_text, generate_text(rng, True, 9000), texts[1], *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(
        create_partitioned_df(spark, DOCS_SCHEMA, enumerate(texts)), "quality", "run"
    )
    label_rows = [(i, int(i % 3 > 0)) for i in range(200)] + [
        (None, 1),
        (7, None),
        (999, 0),
        (303, 0),
    ]
    labels_df = create_partitioned_df(
        spark, "doc_id bigint, quality int", label_rows + label_rows[:9]
    )
    model = train_quality_model(docs_df, labels_df, sample_rows=150)

    scores = values(
        docs_df.withColumn("score", model.score("text")), "score", by="doc_id"
    )
    assert [score >= 0.3 for score in scores[200:300]] == [
        i % 3 > 0 for i in range(200, 300)
    ]
    assert 0.55 < scores[300] < 0.85 < scores[301]
    assert scores[302:306] == [scores[1], 0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)

    labelled_df = docs_df.where("doc_id = 300").withColumn(
        "lines", model.label_lines("text")
    )
    (lines,) = values(labelled_df, "lines", by="doc_id")
    predictions = {line["line"]: line["good"] > 0.5 for line in lines}
    assert all(predictions[n] for n in range(28)) and not any(
        predictions[n] for n in range(33, 41)
    )


def test_score_is_length_weighted_mean_of_line_probabilities(spark, monkeypatch):
    rng = random.Random(18)
    label_counts = []
    original_fit = quality.fit_field

    def fit_spy(chains, labels, **options):
        label_counts.append(len(labels))
        return original_fit(chains, labels, **options)

    monkeypatch.setattr(quality, "fit_field", fit_spy)
    texts = [generate_text(rng, False, 200), generate_text(rng, True, 300)]
    labels_df = create_partitioned_df(
        spark, "doc_id bigint, quality int", [(0, 0), (1, 1)]
    )
    model = train_quality_model(
        create_partitioned_df(spark, DOCS_SCHEMA, enumerate(texts)), labels_df
    )
    assert label_counts == [500]

    lines = [*texts[0].split("\n")[:3], "", *texts[1].split("\n")[:5]]
    mixed_df = create_partitioned_df(spark, DOCS_SCHEMA, [(2, "\n".join(lines))])
    score, line_labels = mixed_df.select(
        model.score("text"), model.label_lines("text")
    ).first()
    lengths = [len(lines[entry.line].strip()) for entry in line_labels]
    assert score == pytest.approx(
        np.average([e.good for e in line_labels], weights=lengths), abs=1e-8
    )


def test_score_is_neutral_without_training_labels(spark):
    docs_df = create_partitioned_df(spark, DOCS_SCHEMA, [(1, "Some text.")])
    model = train_quality_model(
        docs_df, create_partitioned_df(spark, "doc_id bigint, quality int", [])
    )
    assert docs_df.select(model.score("text")).first()[0] == 0.5
