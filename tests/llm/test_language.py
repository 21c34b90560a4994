"""Test backpropagation against finite differences, and the model on held-out synthetic texts."""

import random

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from ledgersieve.llm.gru import PADDING, Network
from ledgersieve.llm.language import train_language_model
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import values

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "ab": ["tak", "lom", "sin"],
    "ba": ["kat", "mol", "nis"],
    "cy": ["да", "не"],
}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    network = Network(*(w.astype(np.float64) for w in Network.untrained(3, 5, 4, rng)))
    windows = rng.integers(97, 103, (9, 6)).astype(np.uint8)
    windows[6:, 0] = PADDING
    labels = rng.integers(3, size=6)
    states = rng.uniform(-1, 1, (2, 5, 6))

    def compute_loss(perturbed: Network) -> float:
        label_probs = perturbed.probabilities(windows, states.copy())[
            :, labels, np.arange(6)
        ]
        return -np.log(label_probs)[windows != PADDING].mean()

    for name, gradient in (
        network.gradients(windows, labels, states.copy())._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        central_difference = (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-4, abs=0
        )


def softsign(x: np.ndarray) -> np.ndarray:
    return x / (1 + abs(x))


def reference_bidirectional_pass(network: Network, text: np.ndarray) -> np.ndarray:
    """Run the standard GRU recurrence in both directions and return per-byte probabilities."""
    logits = np.tile(network.bias.T, (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.proposal.shape[1])
        for pos in positions:
            inputs = [*network.embedding[:, text[pos]], 1]
            reset, update = np.split(
                (1 + softsign(network.gates[direction] @ [*state, *inputs])) / 2, 2
            )
            candidate = softsign(
                network.proposal[direction] @ [*inputs, *(reset * state)]
            )
            state = (1 - update) * state + update * candidate
            logits[pos] += network.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("reluctance_to_forget", [0, 3])
def test_hidden_state_propagates_through_entire_text(reluctance_to_forget):
    rng = np.random.default_rng(5)
    network = Network.untrained(3, 5, 4, rng)
    network.gates[:, 5:, -1] -= reluctance_to_forget
    texts = [
        rng.integers(97, 103, (size, 6)).astype(np.uint8)
        for size in (1, 150, 2, 32, 33)
    ]
    is_first = np.concatenate([np.arange(len(text)) == 0 for text in texts])
    actual = network.label_texts(np.vstack(texts), is_first).mT.reshape(-1, 3)
    expected = np.vstack(
        [reference_bidirectional_pass(network, text.ravel()) for text in texts]
    )
    assert np.abs(actual - expected).max() < 2e-4


def test_training_does_not_truncate_long_texts(spark):
    text = "tak " * 3000 + "quixotic " * 40 + "tak " * 3000
    model = train_language_model(
        create_partitioned_df(spark, "text string, lang string", [(text, "ab")]),
        steps=1,
    )
    assert int.from_bytes(b"ixo") in model.spelling.usual


def test_classifies_held_out_texts_without_truncation(spark):
    rng = random.Random(14)

    def generate_text(lang: str, n_words: int) -> str:
        return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))

    langs = [
        "cy",
        "cy",
        *rng.choices(["ab", "ba"], k=398),
        *rng.choices([*SYLLABLES], k=60),
    ]
    rows = [(generate_text(lang, rng.randint(4, 60)), lang) for lang in langs]
    mixed_language_text = generate_text("ab", 2_000) + " " + generate_text("ba", 6_000)
    rows += [(mixed_language_text, None), (None, "ab"), ("", "zz"), ("12 ... 34", "zz")]
    docs_df = create_partitioned_df(
        spark, f"{DOCS_SCHEMA}, lang string", ((i, *row) for i, row in enumerate(rows))
    )
    train_df = with_clashing_columns(
        docs_df.where("doc_id NOT BETWEEN 400 AND 459"), "bytes", "start"
    )
    model = train_language_model(train_df, sample_rows=30, steps=80)
    assert model.languages == ("ab", "ba", "cy")

    predictions = values(
        docs_df.withColumn("found", model.identify("text")), "found", by="doc_id"
    )
    assert [prediction["lang"] for prediction in predictions[400:460]] == langs[400:]
    assert predictions[460] == {"lang": "ba", "score": pytest.approx(0.75, abs=0.03)}
    assert predictions[461:] == [{"lang": "und", "score": 0}] * 3


@pytest.mark.parametrize("learned", [1, 2, 3])
def test_drops_unknown_languages_and_keeps_short_valid_texts(spark, learned):
    rng = random.Random(16)

    def generate_text(syllables, n_words: int) -> str:
        return " ".join(generate_words(rng, n_words, syllables))

    langs = [*SYLLABLES][:learned]
    valid_rows = [(generate_text(SYLLABLES[lang], 30), lang) for lang in langs * 40]
    valid_rows += [
        (generate_text(SYLLABLES[lang], n).upper(), None)
        for lang in langs
        for n in (1, 2, 3, 8)
    ]
    unknown_syllables = [
        "abcdefghijklmnopqrstuvwxyz",
        ["ita", "osk", "nla"],
        ["κα", "λη"],
    ]
    rows = valid_rows + [
        (generate_text(syllables, n), None)
        for syllables in unknown_syllables
        for n in (12, 300)
    ]
    docs_df = create_partitioned_df(
        spark, f"{DOCS_SCHEMA}, lang string", ((i, *row) for i, row in enumerate(rows))
    )
    filtered_df = keep_known_languages(spark, docs_df, "")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(valid_rows))
    )


def test_keeps_unseen_texts_in_low_resource_language(spark):
    rng = random.Random(17)
    cjk_chars = [chr(0x4E00 + i) for i in range(3000)]
    rows = [
        (" ".join(generate_words(rng, 30, SYLLABLES["ab"])), "ab") for _ in range(60)
    ]
    rows += [
        ("".join(generate_words(rng, 30, cjk_chars)), lang)
        for lang in ["zh"] * 5 + [None] * 20
    ]
    docs_df = create_partitioned_df(
        spark, f"{DOCS_SCHEMA}, lang string", ((i, *row) for i, row in enumerate(rows))
    )
    assert keep_known_languages(spark, docs_df, "").count() == len(rows)
