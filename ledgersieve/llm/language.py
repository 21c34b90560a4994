"""Language identification using a byte-level recurrent network with mean pooling.

Each text is processed in full in both directions, carrying the hidden state from end to end. A
text's probability for a language is the mean of its per-byte probabilities for that language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.batches import map_column, struct_of
from ledgersieve.llm.familiarity import Spelling
from ledgersieve.llm.gru import PADDING, Network
from ledgersieve.llm.training import bounded_sample, minimize_with_adam

UNDETERMINED = "und"

_WINDOW_BYTES = 48
_STATE_SIZE, _BYTE_FEATURES = 16, 8
_WINDOWS_PER_STEP = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: Network | None
    spelling: Spelling | None = None

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, ``lang``, and its probability, ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties go to the language that sorts first. Texts of any length are
        classified independently of other rows and columns.
        """
        return map_column(text, self._identify, "lang string, score double")

    def recognizes(
        self, text: Column | str, min_score: float, min_familiarity: float
    ) -> Column:
        """Return whether a text meets the language score and spelling familiarity thresholds.

        Always false for texts that ``identify`` labels as undetermined.
        """

        def meets_thresholds(texts: pa.Array) -> pa.Array:
            predictions = self._identify(texts)
            langs = predictions.field("lang").to_numpy(zero_copy_only=False)
            scores = predictions.field("score").to_numpy()
            is_known = (scores > 0) & (scores >= min_score)
            if self.spelling is not None:
                is_known &= (
                    self.spelling.familiarity(texts.to_pylist(), langs)
                    >= min_familiarity
                )
            return pa.array(is_known)

        return map_column(text, meets_thresholds, "boolean")

    def _identify(self, texts: pa.Array) -> pa.Array:
        pooled = np.zeros((len(texts), 1 + len(self.languages)))
        windows, text_idx = _split_into_windows(texts)
        if self.network is not None and len(windows):
            probs = self.network.label_texts(windows, np.diff(text_idx, prepend=-1) > 0)
            mask = (windows != PADDING).astype(probs.dtype)
            np.add.at(
                pooled[:, 1:],
                text_idx,
                np.einsum("wcp,wp->wc", probs, mask).astype(float),
            )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        pooled *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        totals = pooled.sum(axis=1)
        langs = pa.array([UNDETERMINED, *self.languages]).take(pooled.argmax(axis=1))
        return struct_of(
            lang=langs, score=pooled.max(axis=1) / np.where(totals > 0, totals, 1)
        )


def train_language_model(
    examples: DataFrame, *, sample_rows: int = 4000, steps: int = 400
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on up to ``sample_rows`` distinct examples.

    Spark draws a stratified sample, balanced across languages as far as the data allows. Texts are
    not truncated. Rows with a null language or no letters are dropped, and other columns are
    ignored. Training is deterministic regardless of row order or partitioning.
    """
    valid_df = examples.select("lang", "text").where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    sample = bounded_sample(
        valid_df, sample_rows, F.col("text"), F.col("lang")
    ).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    by_language = {
        lang: texts.filter(labels == i).to_pylist() for i, lang in enumerate(languages)
    }
    network = _fit_network(texts, labels, steps)
    return LanguageModel(tuple(languages), network, Spelling.learned_from(by_language))


def _fit_network(texts: pa.Array, labels: np.ndarray, steps: int) -> Network:
    """Train with truncated backpropagation, sampling one window per batch slot at each step.

    At each step about half of the slots switch text, and half of those keep their hidden state.
    This trains the network to start a text, use earlier context and detect a change of language.
    """
    windows, text_idx = _split_into_windows(texts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    rng = np.random.default_rng(0)
    network = Network.untrained(labels.max() + 1, _STATE_SIZE, _BYTE_FEATURES, rng)
    batch_idx = rng.integers(len(texts), size=_WINDOWS_PER_STEP)
    states = network.blank_states(_WINDOWS_PER_STEP)

    def compute_gradients() -> Network:
        draws = rng.random(_WINDOWS_PER_STEP)
        np.copyto(
            batch_idx, rng.integers(len(texts), size=len(batch_idx)), where=draws < 0.5
        )
        states[..., draws < 0.25] = 0
        batch = windows[rng.integers(offsets[batch_idx], offsets[batch_idx + 1])]
        return network.gradients(
            np.ascontiguousarray(batch.T), labels[batch_idx], states
        )

    minimize_with_adam(network, compute_gradients, steps, rate=0.03)
    return network


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows (window, position) and the source text index of each window."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [
        text + bytes([PADDING]) * (-len(text) % _WINDOW_BYTES) for text in encoded
    ]
    text_idx = np.repeat(
        np.arange(len(padded)), [len(text) // _WINDOW_BYTES for text in padded]
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _WINDOW_BYTES),
        text_idx,
    )
