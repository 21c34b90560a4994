"""Distributed connected components for graphs that may not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.batches import map_batches
from ledgersieve.sizing import slice_rows
from ledgersieve.storage import materialize

EDGE_SCHEMA = "doc_id bigint, component_id bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (doc_id, component_id) to the smallest node in its component.

    Each iteration contracts edges within partitions of bounded size, then applies pointer jumping.
    Edges are partitioned by their larger endpoint, so the edges to a huge component's root never
    all land in one task. Every iteration is materialized to shared storage.
    """
    rows_per_partition = slice_rows(edges.sparkSession)
    edges = materialize(edges.select("doc_id", "component_id"))
    while (num_partitions := math.ceil(edges.count() / rows_per_partition)) > 1:
        partitioned = edges.distinct().repartition(num_partitions, "doc_id")
        stars = materialize(map_batches(partitioned, _contract_edges, EDGE_SCHEMA))
        parents = stars.groupBy(F.col("doc_id").alias("before")).agg(
            F.min("component_id").alias("component_id")
        )
        jumped = materialize(
            stars.withColumnRenamed("component_id", "before").join(parents, "before")
        )
        edges = jumped.drop("before")
        targets = jumped.groupBy("doc_id").agg(
            F.min("component_id").alias("component_id"), F.max("before").alias("before")
        )
        if targets.where("component_id != before").isEmpty():
            return materialize(targets.drop("before"))
    return materialize(map_batches(edges.coalesce(1), _contract_edges, EDGE_SCHEMA))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    endpoints = [
        np.stack([batch["doc_id"], batch["component_id"]]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"doc_id": nodes, "component_id": nodes[root]})
