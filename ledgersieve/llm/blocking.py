"""Prefix-filter blocking of shingle sets, so that any two similar sets share at least one block.

A single R-tree over the corpus would not fit in a task, and in high dimensions its bounding boxes
prune too little to avoid quadratic work, so one tree is built per block instead. A block contains
the sets that have the same shingle in their prefix. A set's prefix is its rarest shingles, one more
than a similar set can be missing. Most sets have enough unique shingles to belong to no block.

Blocking is lossless under any global shingle ordering. Here, shingles with a negative hash come
first, ordered by document frequency, followed by the rest, ordered by hash. Counting only the
first half halves the shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.llm.batches import CHUNK_SIZE, map_texts
from ledgersieve.llm.count_tree import count_vectors
from ledgersieve.llm.ragged import Ragged, sizes_to_offsets
from ledgersieve.llm.words import mix64, build_shingle_sets
from ledgersieve.sizing import slice_rows
from ledgersieve.storage import materialize

# Sample one in this many occurrences to detect shingles that are too frequent for one task.
_PROBE_SPACING = 128
_MIN_PROBES = 4
_MAX_FREQUENT = 1 << 18
_AFTER_ALL_COUNTS = 1 << 48


@dataclass(frozen=True)
class Similarity:
    """Shingle width (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def deciding(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length per set size that guarantees overlap with any similar set."""
        return sizes * (100 - self.percent) // 100 + 1

    def leading(self, sets: Ragged) -> Ragged:
        """Return each set's first shingles in the global ordering, covering at least its prefix."""
        in_prefix = sets.places() < sets.spread(self.deciding(sets.sizes))
        return sets.where(in_prefix | (sets.values < 0))


def profile_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the set size, 128-bit fingerprint and count vector for each (doc_id, text) row."""

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], similarity.words)
        leading = similarity.leading(sets)
        id_hashes = mix64(batch["doc_id"].fill_null(0).to_numpy())
        samples = leading.where(
            mix64(leading.values + leading.spread(id_hashes)) % _PROBE_SPACING == 0
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "sum": sets.sums(sets.values),
                "mixed_sum": sets.sums(mix64(sets.values)),
                "counts": count_vectors(sets).to_arrow(),
                "spare": leading.sizes - similarity.deciding(sets.sizes),
                "probes": samples.to_arrow(),
            }
        )

    schema = """doc_id bigint, n_shingles bigint, sum bigint, mixed_sum bigint, counts array<int>,
        spare bigint, probes array<bigint>"""
    return map_texts(docs, profile_batch, schema)


def blocks(
    docs: DataFrame,
    profiles: DataFrame,
    selected_profiles: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return (group, size, doc_id) for blocks of ``selected_profiles`` with at least two members.

    Blocks with identical members, which are common among near-duplicates, are deduplicated.
    """
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    memberships = materialize(
        _find_shared_shingles(docs, profiles, similarity)
        .withColumn("rank", F.row_number().over(frequency_window))
        .join(selected_profiles.select("doc_id", "spare"), "doc_id")
        .where("rank > spare")
        .select(F.col("shingle").alias("group"), "doc_id")
        .distinct()
    )
    block_signatures = memberships.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members"),
    )
    unique_blocks = (
        block_signatures.where("size > 1")
        .groupBy("size", "first", "members")
        .agg(F.min("group").alias("group"))
    )
    return unique_blocks.select("group", "size").join(memberships, "group")


def _find_shared_shingles(
    docs: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (doc_id, shingle, holders) for each leading shingle found in multiple documents.

    Occurrences are packed into arrays and shuffled to buckets of bounded size. Frequent shingles
    are salted across all buckets; they are known to be shared and are ranked by sample count.
    """
    samples = profiles.select(F.explode("probes").alias("shingle"))
    num_samples = samples.count()
    num_buckets = math.ceil(
        (num_samples + 1) * _PROBE_SPACING / slice_rows(docs.sparkSession)
    )
    frequent = (
        samples.groupBy("shingle")
        .count()
        .where(F.col("count") >= max(_MIN_PROBES, num_samples / _MAX_FREQUENT))
        .toArrow()
    )
    frequent_shingles = pd.Index(frequent["shingle"].to_numpy())
    frequent_ranks = frequent["count"].to_numpy() + _AFTER_ALL_COUNTS

    def assign_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        leading = similarity.leading(
            build_shingle_sets(batch["text"], similarity.words)
        )
        ids = leading.spread(batch["doc_id"].to_numpy())
        salt = np.where(
            frequent_shingles.get_indexer(leading.values) < 0, 0, mix64(ids)
        )
        bucket = ((leading.values + salt) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        bucket_ids, sizes = np.unique(bucket, return_counts=True)
        return pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int64),
                "shingles": Ragged(
                    leading.values[order], sizes_to_offsets(sizes)
                ).to_arrow(),
                "ids": Ragged(ids[order], sizes_to_offsets(sizes)).to_arrow(),
            }
        )

    def count_shared_shingles(bucket: pa.Table) -> pa.Table:
        shingles = bucket["shingles"].combine_chunks().flatten().to_numpy()
        ids = bucket["ids"].combine_chunks().flatten().to_numpy()
        codes, unique_shingles = pd.factorize(shingles)
        doc_counts = np.bincount(codes)
        frequent_idx = frequent_shingles.get_indexer(unique_shingles)
        doc_counts[frequent_idx >= 0] = frequent_ranks[frequent_idx[frequent_idx >= 0]]
        occurrences = pa.table(
            {"doc_id": ids, "shingle": shingles, "holders": doc_counts[codes]}
        )
        return occurrences.filter(doc_counts[codes] > 1)

    packed = map_texts(
        docs.where("doc_id IS NOT NULL"),
        assign_buckets,
        "bucket bigint, shingles array<bigint>, ids array<bigint>",
        4 * CHUNK_SIZE,
    )
    return packed.groupBy("bucket").applyInArrow(
        count_shared_shingles, "doc_id bigint, shingle bigint, holders bigint"
    )
