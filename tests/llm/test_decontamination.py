"""Test the prefix-filtered join against a brute-force sliding window search."""

import random
import re

import pytest

from ledgersieve.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(doc_id, text, items, rule: ContaminationRule) -> tuple:
    words, hit_positions, matched_ids = split_words(text), set(), set()
    for item_id, item in items:
        item = split_words(item)
        window_size = min(len(item), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            for pos in range(len(words) - window_size + 1):
                if not set(window) & set(words[pos : pos + window_size]):
                    continue
                offsets = range(window_size - shingle_size + 1)
                n_matches = sum(
                    words[pos + p : pos + p + shingle_size]
                    == window[p : p + shingle_size]
                    for p in offsets
                )
                if 100 * n_matches >= rule.containment_percent * len(offsets):
                    hit_positions |= set(range(pos, pos + window_size))
                    matched_ids.add(item_id)
    starts, ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    passages = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        passages,
        contaminated,
    )


@pytest.mark.parametrize(
    ("session_name", "rule"),
    [
        ("spark", ContaminationRule()),
        ("tight", ContaminationRule(10, 2, containment_percent=70)),
    ],
)
def test_contamination_matches_brute_force(request, session_name, rule):
    rng = random.Random(4)
    long, exact, short = (generate_words(rng, n) for n in (30, 13, 7))
    items = [(10, " ".join(long)), (9, ", ".join(exact).upper()), (2, " ".join(short))]
    items += [
        (3, "Quux"),
        (4, "na na na " * 9),
        (5, None),
        (6, "?!"),
        (None, "\xe9 \xe9 7"),
    ]
    items += [(7, " ".join(long[5:20])), items[0]]
    injected = [
        long,
        long[:12],
        long[9:24],
        exact,
        exact[1:],
        exact[::-1],
        short,
        ["quux"] * 2,
    ]
    injected += [
        ["na"] * 12,
        ["na"] * 15,
        long[:14] + ["x"] + long[15:],
        ["\xe9", "\xe9_7"],
    ]
    texts = [
        " ".join(generate_words(rng, n_before) + words + generate_words(rng, n_after))
        for words in injected
        for n_before, n_after in ((0, 0), (3, 0), (0, 2), (20, 20))
    ]
    texts += [" ".join(["pad"] * padding + exact) for padding in (247, 248, 4000)]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (0, texts[12]),
        (None, texts[0]),
    ]
    session = request.getfixturevalue(session_name)
    docs_df = with_clashing_columns(
        create_partitioned_df(session, DOCS_SCHEMA, docs), "row", "n_words"
    )
    result_df = find_contamination(
        docs_df, create_partitioned_df(session, ITEMS_SCHEMA, items), rule
    )
    assert_same_rows(
        collect_rows(result_df),
        [brute_force_overlap(*doc, items, rule) for doc in docs],
    )


def test_drops_only_contaminated_rows(either_session):
    docs = [
        (1, "the quick fox", "r"),
        (1, "another text", "r"),
        (None, "Quick, fox!", "r"),
    ]
    docs += [(2, None, "r"), (3, "quick fox " + "and " * 400_000, "r")]
    docs_df = create_partitioned_df(either_session, f"{DOCS_SCHEMA}, row string", docs)
    clean_df = drop_contaminated(
        docs_df, create_partitioned_df(either_session, ITEMS_SCHEMA, [(1, "quick fox")])
    )
    assert_same_rows(collect_rows(clean_df), [docs[1], *docs[3:]])


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        create_partitioned_df(spark, DOCS_SCHEMA, [(1, "two words")]),
        create_partitioned_df(spark, ITEMS_SCHEMA, []),
    )
    assert collect_rows(result_df) == [(1, 2, 0, [], [], False)]
