"""Test the corpus queries and pipeline on sample, edge-case and empty tables."""

import math
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgersieve.llm import queries, queries_sql
from ledgersieve.llm.blocking import Similarity
from ledgersieve.storage import materialize
from tests.llm.support import (
    CORPUS_TABLES,
    EDGE_CASE_TEXTS,
    connect_corpus_views,
    library_encoder,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.llm.test_alignment import reference_alignment_counts
from tests.llm.test_jaccard import brute_force_near_duplicates
from tests.llm.test_site_templates import extract_article_text
from tests.support import assert_same_rows, assert_same_table, collect_rows

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicates,
    queries.chat_transcripts,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.document_licenses,
    queries.document_quality,
    queries.document_shards,
    queries.document_tokens,
    queries.nearest_embeddings,
    queries.page_texts,
    queries.benchmark_search,
    queries.packed_pieces,
    queries.tokenizer_alignment,
]


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def tables(sample):
    return connect_corpus_views(sample)


def add_edge_cases(table: pa.Table) -> pa.Table:
    """Return a subset of rows plus duplicates, nulls and columns that clash with internal names."""
    records = table[:60].to_pylist()
    records += records[:5] * 2 + [
        records[0] | {name: None} for name in table.column_names
    ]
    edge_cases = pa.Table.from_pylist([*records, {}], table.schema)
    for name in ("row", "key", "score", "ids", "size", "group", "found"):
        edge_cases = edge_cases.append_column(name, pa.repeat("clash", len(edge_cases)))
    return edge_cases


@pytest.fixture(scope="module")
def result_of(spark, sample, tmp_path_factory):
    """Run all queries concurrently on sample, edge-case and empty tables; yield a result getter."""
    dataset_dirs = {
        "sample": sample,
        **{k: tmp_path_factory.mktemp(k) for k in ("odd", "empty")},
    }
    for name in CORPUS_TABLES:
        table = pq.read_table(sample / f"{name}.parquet")
        pq.write_table(add_edge_cases(table), dataset_dirs["odd"] / f"{name}.parquet")
        pq.write_table(table[:0], dataset_dirs["empty"] / f"{name}.parquet")

    def run_query(query, dataset):
        return query(spark, str(dataset_dirs[dataset])).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (q, dataset): pool.submit(run_query, q, dataset)
            for q in QUERIES
            for dataset in dataset_dirs
        }
        yield lambda query, dataset="sample": futures[query, dataset].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_columns(result_of, query):
    assert result_of(query, "empty").num_rows == 0
    assert result_of(query, "empty").column_names == result_of(query).column_names


@pytest.mark.parametrize("query", QUERIES)
def test_edge_case_input_returns_rows_with_same_columns(result_of, query):
    assert result_of(query, "odd").num_rows > 0
    assert result_of(query, "odd").column_names == result_of(query).column_names


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.benchmark_overlap, queries.benchmark_search],
)
def test_results_match_reference_sql(result_of, tables, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_same_table(result_of(query), tables.sql(statement).to_arrow_table())


def test_near_duplicates_match_brute_force(result_of, tables):
    docs = tables.sql("SELECT doc_id, text FROM documents").fetchall()
    expected, _ = brute_force_near_duplicates(docs, Similarity(4, 85))
    assert_same_rows(collect_rows(result_of(queries.near_duplicates)), expected)


def test_page_texts_match_article_content(result_of, tables):
    expected = []
    for page_id, url, page in tables.sql("FROM pages").fetchall():
        text = extract_article_text(page)
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        collect_rows(result_of(queries.page_texts).drop_columns("template_chars")),
        expected,
    )


def test_transcripts_without_quotes_preserve_turn_order(result_of, tables):
    expected = tables.sql("""SELECT conv_id, string_agg(
            '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn)
        FROM conversations GROUP BY conv_id""")
    actual = result_of(queries.chat_transcripts).select(["conv_id", "text"])
    assert_same_rows(collect_rows(actual), expected.fetchall())


def test_shards_report_document_size_and_checksum(result_of, tables):
    texts = tables.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    shards = result_of(queries.document_shards)
    assert_same_rows([row[:4] for row in collect_rows(shards)], expected)
    assert set(shards["shard"].to_pylist()) == set(range(16))


def test_packed_pieces_match_library_tokens_and_minimize_sequence_count(
    result_of, tables
):
    expected = []
    encode = library_encoder("word_bpe_49k.json")
    for doc_id, text in tables.sql("SELECT doc_id, text FROM documents").fetchall():
        ids = np.array([*encode(text), 1], "<u4")
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = collect_rows(result_of(queries.packed_pieces))
    assert_same_rows([row[:5] for row in rows], expected)
    assert max(row[3] + row[6] for row in rows) <= 4096
    assert len({row[5] for row in rows}) == math.ceil(
        sum(row[3] for row in rows) / 4096
    )


def test_alignment_matches_brute_force(result_of, tables):
    documents, _ = reference_alignment_counts(
        tables.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in documents
    ]
    assert_same_rows(collect_rows(result_of(queries.tokenizer_alignment)), expected)


def test_detects_license_notices_without_false_positives(result_of, tables):
    license_predicate = (
        "regexp_matches(text, 'icensed under|eleased under|rights reserved')"
    )
    license_rows = collect_rows(result_of(queries.document_licenses))
    actual = [(doc_id,) for doc_id, licenses, _ in license_rows if licenses]
    assert_same_rows(
        actual,
        tables.sql(
            f"SELECT doc_id FROM documents WHERE {license_predicate}"
        ).fetchall(),
    )


def test_tokenization_is_lossless_for_all_documents(result_of):
    assert set(result_of(queries.document_tokens)["lossless"].to_pylist()) == {True}


@pytest.mark.parametrize(
    ("query", "is_right", "truth"),
    [
        (queries.document_quality, "predicted = quality", "labels"),
        (queries.document_languages, "lang_pred = lang", "documents"),
    ],
)
def test_held_out_accuracy(result_of, tables, query, is_right, truth):
    tables.register("result", result_of(query))
    from_clause = f"FROM result JOIN {truth} USING (doc_id) WHERE held_out"
    assert (
        tables.sql(f"SELECT avg(({is_right})::INT) {from_clause}").fetchall()[0][0]
        >= 0.9
    )


def test_pipeline_drops_low_quality_duplicate_and_contaminated_documents(
    result_of, tables
):
    tables.register("quality", result_of(queries.document_quality))
    high_quality_sql = "SELECT doc_id, text FROM documents JOIN quality USING (doc_id) WHERE predicted = 1"
    members, _ = brute_force_near_duplicates(
        tables.sql(high_quality_sql).fetchall(), Similarity(5, 80)
    )
    contaminated_ids = {
        row[0] for row in collect_rows(result_of(queries.benchmark_overlap)) if row[-1]
    }
    expected = {component for _, _, component, _ in members} - contaminated_ids
    assert sorted(result_of(corpus_pipeline.run)["doc_id"].to_pylist()) == sorted(
        expected
    )


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, sample):
    docs_df = queries.read_corpus_table(spark, str(sample), "documents")
    edge_cases = [
        (1000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [(None, "Thand of the theron in it, and to the.", "en", "s", 1)]
    edge_cases += [
        (2000, "Thand of the theron in it, and to the.\n" * 9000, None, None, None)
    ]
    duplicates_df = docs_df.where("doc_id < 9").union(
        create_partitioned_df(spark, docs_df.schema.toDDL(), edge_cases * 2)
    )
    docs_df = with_clashing_columns(
        docs_df.union(duplicates_df), "score", "row", "component_id", "encoded"
    )
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, str(sample)))
    ids = [doc_id for doc_id, *_ in collect_rows(docs_df) if doc_id is not None]
    assert len(ids) == len(set(ids)) > 100
    assert not {1000, 1001, 1002, 1004, 1005} & set(ids)
