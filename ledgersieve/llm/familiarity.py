"""Out-of-distribution detection for language identification, based on byte trigrams of words.

A classifier's probabilities sum to one over its known languages, so it can be confident about a
text that is in none of them. This score is independent of the number of languages.
"""

import re
import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np

_NUM_TRIGRAMS = 1 << 24
# A language's rarest trigrams, up to this fraction of its text, count as noise (typos, keys, junk).
_NOISE = 0.01
# An address, URL, key or number: a run of visible ASCII with a digit, an at sign or a scheme.
_IDENTIFIER = re.compile(r"(?<![!-~])[!-~]*?(?:[0-9@]|://)[!-~]*")


@dataclass(frozen=True)
class Spelling:
    """The union of each language's common trigrams, and their expected coverage per language."""

    usual: np.ndarray
    expected: Mapping[str, float]

    @classmethod
    def learned_from(cls, examples: Mapping[str, Iterable[str]]) -> "Spelling":
        """Fit on example texts per language. Languages with less data get lower expected coverage."""
        common_trigrams, expected_coverage = [], {}
        for lang, texts in examples.items():
            per_text_counts = np.hstack(
                [
                    np.unique(_extract_trigrams(text), return_counts=True)
                    for text in texts
                ]
            )
            trigrams, inverse, doc_counts = np.unique(
                per_text_counts[0], return_inverse=True, return_counts=True
            )
            counts = np.bincount(inverse, per_text_counts[1])
            sorted_counts = np.sort(counts)
            is_common = np.isin(
                counts, sorted_counts[sorted_counts.cumsum() >= _NOISE * counts.sum()]
            )
            common_trigrams.append(trigrams[is_common])
            # Leave-one-out estimate: a trigram found in only one text would be unseen without it.
            expected_coverage[lang] = counts[is_common & (doc_counts > 1)].sum() / max(
                counts.sum(), 1
            )
        return cls(np.unique(np.concatenate(common_trigrams)), expected_coverage)

    def familiarity(
        self, texts: Iterable[str | None], langs: Iterable[str]
    ) -> np.ndarray:
        """Return each full text's trigram coverage relative to its language's expected coverage.

        Scores are capped at 1. Coverage is increased by two worst-case standard errors to avoid
        penalizing short texts. Addresses, URLs and keys resemble no language, so each text is also
        scored without them and the higher score is used. Texts with no letters or in an unknown
        language score 0.
        """
        is_common = np.zeros(_NUM_TRIGRAMS, bool)
        is_common[self.usual] = True

        def score_text(text: str, lang: str) -> float:
            matches = is_common[_extract_trigrams(text)]
            if not len(matches) or lang not in self.expected:
                return 0.0
            coverage = np.count_nonzero(matches) / len(matches) + len(matches) ** -0.5
            return coverage / max(self.expected[lang], coverage)

        def get_best_score(text: str | None, lang: str) -> float:
            score = score_text(text := text or "", lang)
            return (
                score
                if score == 1
                else max(score, score_text(_IDENTIFIER.sub("", text), lang))
            )

        return np.fromiter(map(get_best_score, texts, langs), float)


def _extract_trigrams(text: str) -> np.ndarray:
    """Return a trigram centered on each byte of the lowercased letters, with 0 for non-letters."""
    letters = _build_letter_table()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ]
    data = np.frombuffer(
        letters.tobytes().decode("utf-32-le").encode(), np.uint8
    ).astype(np.int32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] > 0]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    return np.fromiter(
        (code * chr(code).isalpha() for code in range(sys.maxunicode + 1)), "<u4"
    )
