"""Test spelling similarity to a trained language. All texts, addresses and keys are synthetic."""

import pytest

from ledgersieve.llm.familiarity import Spelling

SENTENCE = "Please write to the other office before noon."
IDENTIFIERS = [
    "qzxv.kjwq@zzyx.example",
    "QXZ7KWVJ2PPGZQ9XKVBZ",
    "https://xkqz.example/vjwq/zzkx",
]


def familiarity(*texts):
    spelling = Spelling.learned_from({"en": [SENTENCE, SENTENCE.upper()]})
    return spelling.familiarity(texts, ["en"] * len(texts)).tolist()


@pytest.mark.parametrize("identifier", IDENTIFIERS)
def test_addresses_and_keys_do_not_skew_familiarity_score(identifier):
    english_score, identifier_score, foreign_score = familiarity(
        f"Write to {identifier} before noon.",
        identifier,
        f"Hyvää huomenta kaikille {identifier}",
    )
    assert english_score == 1 and identifier_score < 0.5 and foreign_score < 0.5


def test_texts_without_letters_and_very_long_words_score_low():
    *no_letter_scores, long_word_score = familiarity(None, "", "12 34", "q" * 1_000_000)
    assert no_letter_scores == [0, 0, 0] and long_word_score < 0.01
