"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on those of the surrounding lines. A document's
score is the length-weighted mean of its lines' probabilities of being good.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.batches import map_column, struct_of
from ledgersieve.llm.crf import Chains, Field, fit_field
from ledgersieve.llm.ragged import Ragged, ranges
from ledgersieve.llm.training import bounded_sample
from ledgersieve.llm.words import (
    WHITESPACE_TRANSLATION,
    tokenize_and_hash,
    encode_texts,
)
from ledgersieve.sizing import stage_for_join

# Byte classes whose frequencies are line features. All other (non-ASCII) bytes form an extra class.
_KINDS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".",
    "pause": ",;:-",
    "emphasis": "!?",
    "enclosing": "'\"()[]",
    "divider": "|/\\",
    "symbol": "#$%&*+<=>@^_`{}~",
}
_KIND_NUMBER = {name: index for index, name in enumerate(_KINDS)}
_KIND_OF_BYTE = bytes(
    next(
        (_KIND_NUMBER[name] for name in _KINDS if chr(byte) in _KINDS[name]),
        len(_KINDS),
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class _LineFeatures:
    """Zero-based line numbers, lengths and features of each text's non-blank lines."""

    numbers: Ragged
    lengths: np.ndarray
    features: np.ndarray

    @property
    def chains(self) -> Chains:
        return Chains(self.features, self.numbers.places() == 0)


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF. With no training examples, it assigns every line a probability of 0.5."""

    field: Field

    def score(self, text: Column | str) -> Column:
        """Score the quality of each full text from 0 to 1. Null, empty and blank texts score 0.

        The score depends only on the text, not on any other rows or columns.
        """
        return map_column(text, self._score, "double")

    def label_lines(self, text: Column | str) -> Column:
        """Return each non-blank line's zero-based number and probability of being good."""
        return map_column(
            text, self._label_lines, "array<struct<line: bigint, good: double>>"
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        row_ids = lines.numbers.owners()
        sums = np.bincount(
            row_ids, self.field.marginals(lines.chains) * lines.lengths, len(texts)
        )
        total_lengths = np.bincount(row_ids, lines.lengths, len(texts))
        return pa.array((sums / np.maximum(total_lengths, 1)).round(9))

    def _label_lines(self, texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        labels = struct_of(
            line=lines.numbers.values, good=self.field.marginals(lines.chains)
        )
        return pa.ListArray.from_arrays(lines.numbers.offsets.astype(np.int32), labels)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 4000
) -> QualityModel:
    """Train a model on ``docs`` (doc_id, text) and their ``labels`` (doc_id, quality 0 or 1).

    The CRF is fitted on all lines of at most ``sample_rows`` labelled documents, and each line
    inherits its document's label. Null, invalid and orphaned labels are ignored, and conflicting
    labels resolve to the minimum. Duplicate rows count once, and other columns are ignored.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = stage_for_join(
        bounded_sample(valid_labels, sample_rows, F.col("doc_id"), F.lit(0))
    )

    def featurize(texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        offsets = lines.numbers.offsets * lines.features.shape[1]
        return Ragged(lines.features.ravel(), offsets).to_arrow()

    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select(
            "doc_id",
            "quality",
            map_column("text", featurize, "array<float>").alias("lines"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("lines").alias("lines"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = _extract_line_features(pa.array([""])).features.shape[1]
    flat = Ragged.of(examples["lines"].combine_chunks())
    lines = Ragged(
        flat.values.reshape(-1, n_features).astype(np.float64),
        flat.offsets // n_features,
    )
    chains = Chains(lines.values, lines.places() == 0)
    line_labels = lines.spread(examples["quality"].to_numpy())
    return QualityModel(fit_field(chains, line_labels, steps=120, penalty=0.03))


def _extract_line_features(column: pa.Array) -> _LineFeatures:
    texts = encode_texts(column)
    line_offsets = np.append(0, np.flatnonzero(texts.values == ord("\n")) + 1)
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    words = tokenize_and_hash(texts, WHITESPACE_TRANSLATION)
    word_offsets = np.searchsorted(words.starts, line_offsets)
    has_words = np.diff(word_offsets) > 0
    line_nos = ranges(0, np.diff(np.searchsorted(line_offsets, texts.offsets))).where(
        has_words
    )

    by_line = Ragged(words.hashes.values, np.unique(word_offsets))
    word_counts, n_lines = by_line.sizes, len(by_line)
    starts = words.starts[by_line.offsets[:-1]]
    ends = words.ends[by_line.offsets[1:] - 1]
    lengths = ends - starts

    # Count byte classes over each line and its preceding whitespace, then subtract that whitespace.
    n_classes = len(_KINDS) + 1
    span_sizes = np.diff(ends, prepend=0)
    bins = (
        np.repeat(np.arange(n_lines) * n_classes, span_sizes)
        + byte_classes[: span_sizes.sum()]
    )
    class_counts = np.bincount(bins, minlength=n_lines * n_classes).reshape(
        n_lines, n_classes
    )
    class_counts[:, _KIND_NUMBER["space"]] -= span_sizes - lengths

    line_word_keys = by_line.owners() << 32 | by_line.values & 0xFFFFFFFF
    adjacent_repeats = by_line.sums(np.diff(line_word_keys, prepend=-1) == 0)
    total_repeats = by_line.sums(np.diff(np.sort(line_word_keys), prepend=-1) == 0)
    is_duplicate_line = np.ones(n_lines)
    is_duplicate_line[
        np.unique(by_line.sums(by_line.values) + line_nos.owners(), True)[1]
    ] = 0
    features = np.column_stack(
        [
            np.ones(n_lines),
            np.sqrt(class_counts / lengths[:, None]),
            adjacent_repeats / word_counts,
            total_repeats / word_counts,
            by_line.sums(words.ends - words.starts <= 3) / word_counts,
            byte_classes[starts] == _KIND_NUMBER["lower"],
            byte_classes[ends - 1] == _KIND_NUMBER["stop"],
            is_duplicate_line,
        ]
    ).astype(np.float32)
    # Features are more informative for long lines than for short ones.
    weight = (np.log1p(np.minimum(word_counts, 200)) / 4).astype(np.float32)
    return _LineFeatures(
        line_nos, lengths, np.hstack([features, features * weight[:, None]])
    )
