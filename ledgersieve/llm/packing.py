"""Pack documents into training sequences, splitting only those too long for a single sequence.

``split_into_pieces`` tokenizes without a shuffle. ``pack_pieces`` sorts the pieces by length and
assigns them round-robin to pools of bounded size, so all pools share the same length distribution.
``best_fit`` packs each pool, leaving one partially filled sequence; the pieces in those sequences
are pooled and repacked in a second pass. Packing uses only lengths, and the token ids are joined
back afterwards. ``assemble_sequences`` concatenates the token ids of each sequence.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend, literal, named
from ledgersieve.llm.batches import map_groups, map_texts
from ledgersieve.llm.best_fit import Capacity, Rule, best_fit
from ledgersieve.llm.encoders import ID_TYPE, Encoder
from ledgersieve.llm.numbering import with_row_number
from ledgersieve.llm.ragged import Ragged, sizes_to_offsets, ranges
from ledgersieve.storage import materialize


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: Capacity, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into full-size pieces plus a remainder.

    Each output row has ``doc_id``, a 0-based ``piece`` index, its ``start`` offset in the document,
    its ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers. Null or empty
    text produces only ``end_id``, and text is never truncated. Duplicate rows and rows with a null
    id are kept. Other columns are ignored, and empty input produces empty output.
    """
    max_length = capacity.longest_piece

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = encoder.encode(batch["text"])
        ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
        doc_lengths = tokens.sizes + 1
        piece_idx = ranges(0, -(-doc_lengths // max_length))
        starts = piece_idx.values * max_length
        lengths = np.minimum(piece_idx.spread(doc_lengths) - starts, max_length)
        id_bytes = Ragged(
            ids.view(np.uint8), sizes_to_offsets(lengths) * ID_TYPE.itemsize
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(piece_idx.owners()),
                "piece": piece_idx.values.astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids": id_bytes.to_binary().cast(pa.binary()),
            }
        )

    doc_id_ddl = docs.select("doc_id").schema.toNullable().toDDL()
    schema = f"{doc_id_ddl}, piece int, start bigint, length bigint, ids binary"
    return map_texts(docs.select("doc_id", "text"), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity,
    rule: Rule = Rule.RESIDUAL_NORM,
    pool_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and a contiguous in-sequence ``offset``.

    A sequence exceeds a ``capacity`` limit only if it consists of a single oversized piece. Lengths
    that are null or below 1 are treated as 1, and duplicate rows are each packed. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Empty input
    produces empty output. Each task packs about ``pool_size`` pieces at a time.

    Pieces of equal length are ordered by a hash of their columns and ``seed``. The result is
    therefore deterministic across clusters, and a different seed groups the pieces differently.
    """
    nested_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    size_expr = "bigint(greatest(piece.length, 1))"
    hash_expr = f"xxhash64({literal(seed)}, string(piece))"
    keyed_df = materialize(
        extend(
            nested_df,
            size=size_expr,
            draw=hash_expr,
            row="monotonically_increasing_id()",
        )
    )

    def pack(df: DataFrame, pool_key: str) -> DataFrame:
        num_pools = max(math.ceil(df.count() / pool_size), 1)
        pooled_df = df.select(
            "row", "size", "number", *named(pool=f"pmod({pool_key}, {num_pools})")
        )
        schema = f"{pooled_df.schema.toDDL()}, sequence_id bigint, offset bigint, is_last boolean"
        return map_groups(
            pooled_df, "pool", partial(_pack_pools, capacity, rule), schema
        )

    packed_df = materialize(
        pack(with_row_number(keyed_df.drop("piece"), "size", "draw", "row"), "number")
    )
    repacked_df = pack(packed_df.where("is_last"), "xxhash64(sequence_id)")
    assignments_df = packed_df.where("NOT is_last").union(repacked_df)
    return keyed_df.join(assignments_df, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*named(pieces=sorted_pieces_expr))
        .select(
            "sequence_id",
            *named(
                ids="aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))",
                doc_ids="pieces.doc_id",
                lengths="pieces.length",
            ),
        )
    )


def _pack_pools(
    capacity: Capacity, rule: Rule, pools: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack each pool. A sequence's id is its first piece's row number, which is globally unique."""
    for start, end in pairwise(bounds):
        pool = pools[start:end].sort_by("number")
        sizes = pool["size"].to_numpy()
        bin_ids = best_fit(sizes, capacity, rule)
        bins = Ragged(
            np.argsort(bin_ids, kind="stable"), sizes_to_offsets(np.bincount(bin_ids))
        )
        pool = pool.take(bins.values)
        token_offsets = sizes_to_offsets(sizes[bins.values])
        bin_starts = bins.offsets[:-1]
        tokens_per_bin = np.diff(token_offsets[bins.offsets])
        yield (
            pool.append_column(
                "sequence_id", bins.spread(pool["number"].to_numpy()[bin_starts])
            )
            .append_column(
                "offset", token_offsets[:-1] - bins.spread(token_offsets[bin_starts])
            )
            .append_column("is_last", bins.owners() == tokens_per_bin.argmin())
        )
