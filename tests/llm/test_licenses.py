"""Test detection of license notices and full license texts embedded in synthetic text."""

import random
import re
from collections import Counter
from importlib.resources import files
from itertools import pairwise

import pytest

from ledgersieve.llm.license_templates import (
    Template,
    load_templates,
    standard_templates,
)
from ledgersieve.llm.licenses import find_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import collect_rows, values

ZLIB_LICENSE = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated
but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""


def scan(spark, texts, *options) -> list[list[dict]]:
    docs_df = create_partitioned_df(spark, DOCS_SCHEMA, enumerate(texts)).withColumn(
        "found", find_licenses("text", *options)
    )
    return values(docs_df, "found", by="doc_id")


def dice(a: list[str], b: list[str]) -> float:
    shared_bigrams = Counter(pairwise(a)) & Counter(pairwise(b))
    return 2 * shared_bigrams.total() / (len(a) + len(b) - 2)


def test_detects_every_template_embedded_in_other_text(spark):
    filler = " ".join(generate_words(random.Random(9), 30)) + " \xe9\N{GRINNING FACE}\n"
    templates = standard_templates()
    texts = [f"{filler}{template.text.upper()}\n{filler}" for template in templates]
    for template, text, (match,) in zip(templates, texts, scan(spark, texts)):
        assert (match["license"], match["dice"]) == (template.license, 1.0)
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip("./")


def test_matching_ignores_spelling_variants_and_formatting_but_not_wording(spark):
    cases = {
        "Released under the \N{LEFT DOUBLE QUOTATION MARK}MIT\xa0Licence.": ["MIT"],
        "# licensed under\n# CC BY\N{EN DASH}NC 4.0. All rights reserved": [
            "CC-BY-NC-4.0",
            "All-Rights-Reserved",
        ],
        "under the GNU General Public License, which": ["GPL"],
        "A tunnel under the MIT campus; all rights were reserved.": [],
        "filler " * 200_000 + "under the MIT License; " * 3: ["MIT"] * 3,
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = [[match["license"] for match in matches] for matches in scan(spark, cases)]
    assert actual == list(cases.values())


def test_detects_under_the_terms_notices_and_untitled_license_texts(spark):
    cases = {
        "Shared under the terms of the MIT License.": ["MIT"],
        "under the terms of the GNU General Public License, which": ["GPL"],
        "under the terms of the GNU General Public License, version 3": ["GPL-3.0"],
        "under the terms of the GNU Lesser General Public License.": ["LGPL"],
        "under the terms of CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "under the terms of the lease, and under the terms of the License": [],
        "under the terms of the MIT campus lease": [],
        "under the terms of a Creative Commons Attribution-NonCommercial-ShareAlike license": [],
        ZLIB_LICENSE: ["Zlib"],
    }
    actual = [[match["license"] for match in matches] for matches in scan(spark, cases)]
    assert actual == list(cases.values())
    full_text_licenses = {
        name for name, text in standard_templates() if len(text.split()) > 100
    }
    assert full_text_licenses >= {"Zlib", "Unlicense", "CC0-1.0"}


def test_detects_long_licenses_and_ignores_licenses_they_mention(spark):
    cases = {}
    for file in (files("ledgersieve.llm") / "license_texts").iterdir():
        text = "Copyright 2031 A. N. Other\n" + file.read_text("utf-8").replace(
            "software", "sw", 3
        )
        for variant in (text, text.partition("END OF TERMS AND CONDITIONS")[0]):
            cases[variant] = [file.name.removesuffix(".txt")]
    cases["License: MIT"] = ["MIT"]
    actual = [[match["license"] for match in matches] for matches in scan(spark, cases)]
    assert actual == list(cases.values())


def test_best_template_matches_brute_force(spark):
    rng = random.Random(19)
    tokenized_templates = [
        (t.license, re.findall("[a-z0-9]+", t.text.lower()))
        for t in standard_templates()
    ]
    long_templates = [words for _, words in tokenized_templates if len(words) > 99]
    texts = [
        [word for word in words if rng.random() > 0.01] for words in long_templates
    ]
    for words, (match,) in zip(texts, scan(spark, map(" ".join, texts))):
        assert (
            match["license"]
            == max(tokenized_templates, key=lambda template: dice(words, template[1]))[
                0
            ]
        )


def test_tie_resolves_to_first_template_for_each_duplicate_row(spark):
    tied_templates = [
        Template("First", "same words here"),
        Template("Second", "Same, words here!"),
    ]
    docs_df = with_clashing_columns(
        create_partitioned_df(spark, DOCS_SCHEMA, [(1, "the same words here")] * 2),
        "license",
    )
    assert (
        collect_rows(docs_df.select(find_licenses("text", tied_templates)["license"]))
        == [(["First"],)] * 2
    )


def test_best_passage_matches_brute_force(spark, tmp_path):
    rng = random.Random(10)
    template_words = [f"w{i}" for i in range(40)]
    (tmp_path / "Own-1.0.txt").write_text(" ".join(template_words))
    assert load_templates(str(tmp_path)) == [
        Template("Own-1.0", " ".join(template_words))
    ]
    texts = []
    for trial in range(30):
        words = generate_words(rng, 5) + template_words + generate_words(rng, 5)
        for _ in range(trial // 3):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 2)
            )
        texts.append(words)
    actual = scan(spark, map(" ".join, texts), load_templates(str(tmp_path)), 80)
    for words, matches in zip(texts, actual):
        spans = (
            (i, j) for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        )
        best_score = max(dice(words[i:j], template_words) for i, j in spans)
        assert bool(matches) == (best_score >= 0.8)
        for match in matches:
            passage = " ".join(words)[match["start"] : match["end"]].split()
            assert match["dice"] == pytest.approx(dice(passage, template_words))
    assert 5 < sum(map(bool, actual)) < 30
