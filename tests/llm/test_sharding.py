"""Test shard assignment against a global cumulative sum over the sorted rows."""

import random
from collections import Counter

from ledgersieve.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def test_shards_are_contiguous_balanced_and_gapless(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "\xe9" * 9000,
        *("x" * rng.randrange(900) for _ in range(300)),
    ]
    docs = [(None, "no id"), *enumerate(texts), *[(400, "a third of all rows")] * 150]
    sizes = [len((text or "").encode()) + 1 for _, text in docs]

    expected = []
    rows_per_shard = Counter()
    bytes_per_shard = Counter()
    for i, (doc, size) in enumerate(zip(docs, sizes)):
        shard = (2 * sum(sizes[:i]) + size) * 5 // (2 * sum(sizes))
        expected.append((*doc, "clash", "clash", shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        bytes_per_shard[shard] += size
    shuffled_df = create_partitioned_df(
        session, DOCS_SCHEMA, rng.sample(docs, len(docs))
    )
    docs_df = with_clashing_columns(shuffled_df, "size", "shard", "row")
    assert_same_rows(
        collect_rows(assign_shards(docs_df, 5, ["doc_id"], text_size())), expected
    )
    assert all(
        abs(shard_bytes - sum(sizes) / 5) <= max(sizes)
        for shard_bytes in bytes_per_shard.values()
    )


def test_write_shards_preserves_documents_and_omits_empty_shards(spark, tmp_path):
    docs = [(1, "one"), (2, "two")]
    written_df = write_shards(
        create_partitioned_df(spark, DOCS_SCHEMA, docs), str(tmp_path / "out"), 8
    )
    assert sorted(collect_rows(written_df.select("doc_id", "text"))) == docs
    assert {path.name for path in (tmp_path / "out").glob("shard=*")} == {
        "shard=2",
        "shard=6",
    }
