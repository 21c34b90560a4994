"""Detect licences in text using the Dice coefficient over word bigrams.

Texts and templates get the same normalization, which ignores case, punctuation, whitespace and a
few spelling variants. The coefficient of a passage and a template is twice the size of their bigram
multiset intersection, divided by the sum of their sizes. It can only reach a threshold ``t`` if
each is at least ``t / (2 - t)`` times the size of the other. This bound prunes most templates for
an entire text, and limits the passage length for the remaining ones.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from ledgersieve.llm.batches import map_column
from ledgersieve.llm.license_templates import Template, standard_templates
from ledgersieve.llm.ragged import Ragged, ranges
from ledgersieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    shingles,
    tokenize_and_hash,
    encode_texts,
)

# British spellings found in licence texts, mapped to their American equivalents.
_SPELLING_VARIANTS = {
    "authorised": "authorized",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "sublicence": "sublicense",
}
_MATCH_TYPES = {"license": "string", "dice": "double", "start": "int64", "end": "int64"}


class _Match(NamedTuple):
    """A matched passage spanning bigrams ``[first, end)``. The strongest match sorts first."""

    weakness: float
    first: int
    end: int
    template: int
    dice: float


def find_licenses(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_percent: int = 90,
) -> Column:
    """Return all licence matches per text, by position, as (license, dice, start, end) structs.

    A matched passage starts and ends with a run of template bigrams; ``start`` and ``end`` are its
    character offsets. Among overlapping passages, the one with the highest product of shared bigram
    count and Dice coefficient is reported. Ties go to the earlier passage, then the earlier
    template. Null or empty text has no matches. Rows are scanned independently, so duplicate rows,
    extra columns and empty input need no special handling.
    """
    index = _TemplateIndex(
        standard_templates() if templates is None else templates, min_percent
    )
    match_schema = "struct<license: string, dice: double, start: bigint, end: bigint>"
    return map_column(text, index.scan, f"array<{match_schema}>")


class _TemplateIndex:
    """Inverted index from bigrams to the licence templates that contain them."""

    def __init__(self, templates: Sequence[Template], min_percent: int):
        if not 0 < min_percent <= 100:
            raise ValueError("the threshold must be from 1 to 100 percent")
        self.licenses = [template.license for template in templates]
        self.percent = min_percent
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        bigrams = shingles(_normalized_words(encode_texts(template_texts)).hashes, 2)
        self.sizes = bigrams.sizes
        if not self.sizes.all():
            raise ValueError("a template needs at least two words")
        self.smallest = -(-self.sizes * min_percent // (200 - min_percent))
        self.largest = self.sizes * (200 - min_percent) // min_percent

        codes, vocab = pd.factorize(bigrams.values)
        self.known = pd.Index(vocab)
        self.bags = Ragged(codes, bigrams.offsets)
        postings, self.entry_counts = np.unique(
            np.stack([codes, bigrams.owners()]), axis=1, return_counts=True
        )
        self.holders = Ragged(
            postings[1], np.searchsorted(postings[0], np.arange(len(vocab) + 1))
        )

    def scan(self, column: pa.Array) -> pa.Array:
        texts = encode_texts(column)
        words = _normalized_words(texts)
        bigrams = shingles(words.hashes, 2)
        codes = Ragged(self.known.get_indexer(bigrams.values), bigrams.offsets)
        matches_by_row: dict[int, list[_Match]] = {}
        for row, template_idx in self._candidates(codes):
            matches_by_row.setdefault(row, []).extend(
                self._passages(codes[row], template_idx)
            )

        results = [[] for _ in range(len(column))]
        for row, matches in matches_by_row.items():
            word_offset = words.hashes.offsets[row]
            char_starts = np.flatnonzero(texts[row] & 0xC0 != 0x80) + texts.offsets[row]
            for match in _drop_overlapping_matches(matches, len(codes[row])):
                span = (
                    words.starts[word_offset + match.first],
                    words.ends[word_offset + match.end],
                )
                start, end = np.searchsorted(char_starts, span).tolist()
                results[row].append(
                    (self.licenses[match.template], match.dice, start, end)
                )
        return pa.array(results, pa.list_(pa.struct(_MATCH_TYPES)))

    def _candidates(self, codes: Ragged) -> list[tuple[int, int]]:
        """Return the (text, template) index pairs that share enough bigrams to possibly match."""
        in_vocab = codes.where(codes.values >= 0)
        pair_keys, counts = np.unique(
            in_vocab.owners() << 32 | in_vocab.values, return_counts=True
        )
        rows = pair_keys >> 32
        bigram_codes = pair_keys & 0xFFFFFFFF
        postings = ranges(
            self.holders.offsets[bigram_codes], self.holders.sizes[bigram_codes]
        )
        shared_counts = np.minimum(
            postings.spread(counts), self.entry_counts[postings.values]
        )
        posting_templates = self.holders.values[postings.values]
        pair_idx, pair_keys = pd.factorize(
            postings.spread(rows) << 32 | posting_templates
        )
        rows = pair_keys >> 32
        template_idx = pair_keys & 0xFFFFFFFF
        is_candidate = (
            np.bincount(pair_idx, shared_counts) >= self.smallest[template_idx]
        )
        return list(
            zip(rows[is_candidate].tolist(), template_idx[is_candidate].tolist())
        )

    def _passages(self, codes: np.ndarray, template_idx: int) -> Iterator[_Match]:
        """Yield the best match from each run of template bigrams, if it meets the threshold."""
        template_counts = np.bincount(
            self.bags[template_idx], minlength=len(self.known) + 1
        )
        positions = np.flatnonzero(template_counts[codes])
        window_ends = np.searchsorted(positions, positions + self.largest[template_idx])
        is_run_start = np.diff(positions, prepend=-2) > 1
        has_min_overlap = (
            window_ends - np.arange(len(positions)) >= self.smallest[template_idx]
        )
        for start in np.flatnonzero(is_run_start & has_min_overlap):
            hits = positions[start : window_ends[start]]
            shared = np.cumsum(
                _count_prior_occurrences(codes[hits]) < template_counts[codes[hits]]
            )
            total_sizes = hits - hits[0] + 1 + self.sizes[template_idx]
            best = np.argmax(shared / total_sizes)
            if 200 * shared[best] >= self.percent * total_sizes[best]:
                dice = float(2 * shared[best] / total_sizes[best])
                yield _Match(
                    -dice * shared[best], hits[0], hits[best] + 1, template_idx, dice
                )


def _normalized_words(texts: Ragged) -> TokenizedTexts:
    data = texts.values.copy()
    # Latin-1 symbols and general punctuation (e.g. curly quotes, dashes) are also word separators.
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero(data[:-2] == 0xE2)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    data[
        np.concatenate([symbols, symbols + 1, *(punctuation + i for i in range(3))])
    ] = ord(" ")
    words = tokenize_and_hash(Ragged(data, texts.offsets), ALPHANUMERIC_TRANSLATION)
    for variant, canonical in _SPELLING_HASHES:
        words.hashes.values[words.hashes.values == variant] = canonical
    return words


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of the value at each position."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    prior_counts = np.empty_like(order)
    prior_counts[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return prior_counts


def _drop_overlapping_matches(matches: list[_Match], num_bigrams: int) -> list[_Match]:
    is_covered = np.zeros(num_bigrams, bool)
    selected = []
    for match in sorted(matches):
        if not is_covered[match.first : match.end].any():
            is_covered[match.first : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


_SPELLING_HASHES = tokenize_and_hash(
    encode_texts(pa.array(map(" ".join, _SPELLING_VARIANTS.items()))),
    ALPHANUMERIC_TRANSLATION,
).hashes.values.reshape(-1, 2)
