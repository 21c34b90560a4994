"""Exact Jaccard similarity join on word shingles, using R-trees over count vectors.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Representatives are assigned to blocks (``blocking``). In each block, an R-tree over the count
   vectors (``count_tree``) finds candidate pairs. Only the vectors are shuffled.
3. Sets connected by candidate pairs form a candidate group. Each set is shuffled to its group once,
   and pairs that pass the group's R-tree filter are verified against the actual shingles.

A block or candidate group too large for one task is split into tiles without losing any matches.
Large near-duplicate clusters are not tiled against themselves or clusters they cannot match.

Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash.
A text shorter than the shingle size yields one shingle. A null or blank text has an empty set and
matches nothing. Ids should be unique: duplicate rows get the same result, different texts sharing
an id merge their components, and a row with a null id matches nothing. Texts are never truncated,
and empty input returns no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend, named, quoted
from ledgersieve.llm.batches import map_column, map_groups, struct_of
from ledgersieve.llm.blocking import Similarity, blocks, profile_sets
from ledgersieve.llm.components import EDGE_SCHEMA, connected_components
from ledgersieve.llm.count_tree import (
    NUM_GROUPS,
    count_vectors,
    is_similar,
    iter_candidate_pairs,
)
from ledgersieve.llm.ragged import Ragged, sizes_to_offsets
from ledgersieve.llm.sieve import inner_join, without
from ledgersieve.llm.words import build_shingle_sets
from ledgersieve.sizing import stage_for_join, slice_rows
from ledgersieve.storage import materialize

_FINGERPRINT = ["n_shingles", "sum", "mixed_sum"]
# Tile load is measured in documents; this many shingles count as one additional document.
_SHINGLES_PER_LOAD = 1000
_SLICE_ROWS_PER_LOAD = 250


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the similarity join by ``jaccard_join``."""

    similarity: Similarity
    members: DataFrame
    candidates: DataFrame

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id and representative_id for each input row.

        ``component_id`` is the smallest id in the connected component, and ``representative_id``
        is the smallest with the same shingle set. Already connected pairs skip verification, so
        the cost of a near-duplicate cluster is roughly linear in its size.
        """
        components = _find_components(
            _with_tile_count(self.candidates), self.similarity.percent
        )
        by_representative = components.withColumnRenamed("doc_id", "representative_id")
        return self.members.join(by_representative, "representative_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "representative_id").alias("component_id"),
            "representative_id",
        )

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs: left_id, right_id (the larger) and jaccard."""
        percent = self.similarity.percent

        def verify_pairs(
            rows: pa.RecordBatch, cells: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for ids, labels, counts, count_overlaps in _iter_cells(rows, cells):
                sizes = counts.sum(axis=1, dtype=np.int64)
                for row, others in iter_candidate_pairs(counts, percent, labels):
                    overlap = count_overlaps(row, others)
                    size_sum = sizes[row] + sizes[others]
                    columns = {
                        "left_id": np.minimum(ids[row], ids[others]),
                        "right_id": np.maximum(ids[row], ids[others]),
                        "jaccard": overlap / (size_sum - overlap),
                    }
                    yield pa.record_batch(columns).filter(
                        is_similar(overlap, size_sum, percent)
                    )

        tiled = _with_tile_count(self.candidates).withColumn("label", F.col("doc_id"))
        cells = _cells_between(
            tiled, F.pmod(F.xxhash64("doc_id"), "tiles"), F.col("tiles")
        )
        schema = "left_id bigint, right_id bigint, jaccard double"
        return map_groups(cells, "cell", verify_pairs, schema).distinct()


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> JaccardJoin:
    """Find near-duplicate candidates in ``docs``, reading only doc_id and text."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    profiles = materialize(profile_sets(docs, similarity))
    is_matchable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    # Spark only splits skewed join keys if neither side comes directly from an aggregate.
    distinct_sets = materialize(
        profiles.where(is_matchable)
        .groupBy(*_FINGERPRINT)
        .agg(F.min("doc_id").alias("representative_id"), F.min("spare").alias("spare"))
    )
    members = profiles.join(distinct_sets, _FINGERPRINT, "left").select(
        "doc_id",
        "n_shingles",
        F.when(is_matchable, F.col("representative_id"))
        .otherwise(F.col("doc_id"))
        .alias("representative_id"),
    )

    representatives = distinct_sets.withColumnRenamed("representative_id", "doc_id")
    points = (
        materialize(blocks(docs, profiles, representatives, similarity))
        .withColumn("tiles", _tile_count(F.col("size"), docs))
        .join(profiles.select("doc_id", "counts", F.lit(1).alias("load")), "doc_id")
    )
    components = _find_components(points, similarity.percent)
    candidate_groups = materialize(
        components.withColumnRenamed("component_id", "group")
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.words)
        return struct_of(
            counts=count_vectors(sets).to_arrow(), shingles=sets.to_arrow()
        )

    features = map_column(
        "text", extract_features, "counts array<int>, shingles array<bigint>"
    )
    candidates = (
        inner_join(docs, candidate_groups, "doc_id")
        .select("group", "doc_id", features.alias("set"))
        .select("group", "doc_id", "set.*")
        .withColumn("load", F.expr(f"1 + size(shingles) DIV {_SHINGLES_PER_LOAD}"))
    )
    return JaccardJoin(
        similarity, members, materialize(candidates).where("size(shingles) > 0")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    A row with no words forms its own component, and all rows with a null id are kept.
    """
    components = jaccard_join(docs, similarity).components().where("doc_id IS NOT NULL")
    duplicates = materialize(
        components.groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.count("*").alias("rows"),
        )
        .where("NOT stays OR rows > 1")
    )
    unique_docs = without(docs, F.col("doc_id"), duplicates.select("doc_id"))
    repeated_ids = duplicates.where("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = inner_join(docs, repeated_ids, "doc_id").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated.select(*map(quoted, docs.columns)))


def _find_components(points: DataFrame, percent: int) -> DataFrame:
    """Compute connected components from the edges within each group of ``points``.

    ``points`` has columns group, tiles, doc_id, load and counts. If it also has shingles, edges are
    verified pairs; otherwise they are all pairs that pass the overlap upper bound.
    """
    # Hash each member of a large group to two tiles, so a large cluster connects in one pass.
    two_tiles = [
        F.pmod(F.xxhash64("group", "doc_id", F.lit(salt)), "tiles") for salt in (0, 1)
    ]
    cell = F.explode(
        F.array_distinct(F.array(*(F.xxhash64("group", t) for t in two_tiles)))
    )
    first_pass = points.withColumn("label", F.col("doc_id")).withColumn("cell", cell)
    components = connected_components(_find_spanning_edges(first_pass, percent))

    # Only pairs with a member outside the group's core (its large clusters) remain to be checked.
    oversized = points.where("tiles > 1").join(components, "doc_id", "left")
    indexed = oversized.withColumn("row", F.monotonically_increasing_id())
    labelled = materialize(
        indexed.withColumn("label", F.coalesce("component_id", "doc_id"))
    )
    if labelled.isEmpty():
        return components
    large_clusters = _find_large_components(labelled)
    smaller = large_clusters.where("label != largest")
    with_clusters = labelled.join(large_clusters, ["group", "label"], "left")
    flagged = extend(with_clusters, is_core="largest IS NOT NULL")
    if not smaller.isEmpty():
        if "shingles" in points.columns:
            core_rows = flagged.where("is_core").join(smaller, "group", "left_semi")
            candidates = stage_for_join(
                extend(
                    _find_cross_component_candidates(core_rows, percent), reaches="true"
                )
            )
            core_expr = "is_core AND (label = largest OR reaches IS NULL)"
            flagged = extend(flagged.join(candidates, "row", "left"), is_core=core_expr)
        else:
            # Count vectors cannot separate similar clusters, so merge them into a candidate group.
            components = connected_components(
                components.union(smaller.select("label", "largest"))
            )
    pending_groups = stage_for_join(
        flagged.groupBy("group")
        .agg(
            _tile_count(F.expr("sum(IF(is_core, load, 0))"), points).alias(
                "core_tiles"
            ),
            _tile_count(F.expr("sum(IF(is_core, 0, load))"), points).alias(
                "other_tiles"
            ),
        )
        .where("other_tiles > 0")
    )
    if pending_groups.isEmpty():
        return components
    tile = """IF(is_core,
        other_tiles + pmod(xxhash64(doc_id), core_tiles), pmod(xxhash64(doc_id), other_tiles))"""
    partners = "other_tiles + IF(is_core, 0, core_tiles)"
    cells = _cells_between(
        flagged.join(pending_groups, "group"), F.expr(tile), F.expr(partners)
    )
    return connected_components(components.union(_find_spanning_edges(cells, percent)))


def _find_large_components(labelled: DataFrame) -> DataFrame:
    """Return each group's ``largest`` component and any others that exceed one tile."""
    loads = materialize(
        labelled.groupBy("group", "label").agg(*named(load="sum(load)"))
    )
    largest = loads.groupBy("group").agg(
        *named(largest="max(struct(load, label)).label")
    )
    is_large = (_tile_count(F.col("load"), labelled) > 1) | F.expr("label = largest")
    return stage_for_join(
        loads.join(stage_for_join(largest), "group").where(is_large).drop("load")
    )


def _find_cross_component_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Return the ``row`` id of each cluster member that may match a member of another cluster.

    A set's overlap with any cluster member is at most its overlap with the union of the cluster's
    shingles. This is the R-tree bound on the cluster's bounding box, with one dimension per
    shingle. A set's *margin* is how far this bound exceeds the threshold for its own size; two
    sets can match only if their margins sum to at least 0.
    """
    exploded = members.selectExpr(
        "group",
        "label",
        "row",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    postings = exploded.groupBy("group", "shingle").agg(
        *named(crowds="sort_array(collect_set(label))")
    )
    member_cols = ["group", "label", "row", "size"]
    margins = materialize(
        exploded.join(
            stage_for_join(postings.where("size(crowds) > 1")), ["group", "shingle"]
        )
        .groupBy(*member_cols, "crowds")
        .agg(*named(shared="count(*)"))
        .selectExpr(*member_cols, "shared", "explode(crowds) AS other")
        .where("other != label")
        .groupBy(*member_cols, "other")
        .agg(*named(margin=f"{100 + percent} * sum(shared) - {2 * percent}L * size"))
    )
    maxima = margins.groupBy("group", "label", "other").agg(*named(best="max(margin)"))
    swapped = stage_for_join(
        maxima.selectExpr("group", "other AS label", "label AS other", "best")
    )
    joined = margins.join(swapped, ["group", "label", "other"])
    return joined.where("margin + best >= 0").select("row").distinct()


def _with_tile_count(points: DataFrame) -> DataFrame:
    """Add a ``tiles`` column with the number of tiles needed for each row's group."""
    counts = points.groupBy("group").agg(
        _tile_count(F.sum("load"), points).alias("tiles")
    )
    return points.join(
        stage_for_join(counts.where("tiles > 1")), "group", "left"
    ).fillna({"tiles": 1})


def _tile_count(load: Column, points: DataFrame) -> Column:
    return F.ceil(
        load / max(slice_rows(points.sparkSession) // _SLICE_ROWS_PER_LOAD, 8)
    )


def _cells_between(rows: DataFrame, tile: Column, partners: Column) -> DataFrame:
    """Replicate each row to the cells pairing its tile with its group's first ``partners`` tiles."""
    replicated = rows.withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), partners - 1))
    )
    tile_pair = F.least("tile", "other"), F.greatest("tile", "other")
    return replicated.withColumn("cell", F.xxhash64("group", *tile_pair))


def _find_spanning_edges(cells: DataFrame, percent: int) -> DataFrame:
    """Return a spanning forest over each cell's labels that preserves its connected components."""

    def merge_labels(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for _, labels, counts, count_overlaps in _iter_cells(rows, offsets):
            sizes = counts.sum(axis=1, dtype=np.int64)
            for row, others in iter_candidate_pairs(counts, percent, labels):
                if count_overlaps:
                    overlap = count_overlaps(row, others)
                    others = others[
                        is_similar(overlap, sizes[row] + sizes[others], percent)
                    ]
                if len(others):
                    matched_labels = np.append(labels[others], labels[row])
                    labels[(labels[:, None] == matched_labels).any(axis=1)] = (
                        matched_labels.min()
                    )
            merged.append(labels)
        before = rows["label"].to_numpy()
        after = np.concatenate(merged)
        yield pa.record_batch({"doc_id": before, "component_id": after}).filter(
            before != after
        )

    feature_cols = [name for name in ("counts", "shingles") if name in cells.columns]
    projected = cells.select("cell", "doc_id", "label", *feature_cols)
    return map_groups(projected, "cell", merge_labels, EDGE_SCHEMA)


def _iter_cells(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield each cell's ids, labels, count vectors and overlap counter (None without shingles)."""
    ids = rows["doc_id"].to_numpy()
    labels = rows["label"].to_numpy().copy()
    counts = Ragged.of(rows["counts"]).values.reshape(-1, NUM_GROUPS)
    has_sets = "shingles" in rows.schema.names
    for start, end in pairwise(offsets.tolist()):
        count_overlaps = (
            _make_overlap_counter(Ragged.of(rows["shingles"][start:end]))
            if has_sets
            else None
        )
        yield ids[start:end], labels[start:end], counts[start:end], count_overlaps


def _make_overlap_counter(sets: Ragged) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes the exact intersection sizes of one set with other sets."""
    codes, uniques = pd.factorize(sets.values)
    encoded = Ragged(codes, sets.offsets)
    sizes = sets.sizes
    last_seen_row = np.full(len(uniques), -1, np.int32)

    def count_overlaps(row: int, others: np.ndarray) -> np.ndarray:
        last_seen_row[encoded[row]] = row
        is_shared = (
            last_seen_row[np.concatenate([encoded[other] for other in others])] == row
        )
        return np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
        )

    return count_overlaps
