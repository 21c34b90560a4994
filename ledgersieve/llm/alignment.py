"""Align two tokenizers on the same texts and count token id co-occurrences across a corpus.

A *group* ends wherever both tokenizers end a token at the same byte. A *link* is a pair of tokens
whose byte spans overlap. A corpus has more links than tokens, far too many to shuffle as rows, so
they are counted with an external merge sort over the compressed runs of ``pair_runs``:

1. Each task buffers a bounded number of links and spills them as one sorted run per radix.
2. A multi-level heap merge with bounded fan-in reduces each radix's runs to one list of counts.
3. The counts are joined back to the runs to compute each run's contribution to its documents.

Each pair appears at most once per run, so frequent pairs do not cause task skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend
from ledgersieve.llm import pair_runs
from ledgersieve.llm.batches import map_batches, map_groups, iter_text_chunks
from ledgersieve.llm.encoders import Encoder
from ledgersieve.llm.ragged import Ragged, concat_rows
from ledgersieve.storage import materialize

_NUM_SLOTS = 1 << pair_runs.SLOT_BITS
_NUM_RADIXES = 1 << pair_runs.RADIX_BITS
_CHUNK_BYTES = 1 << 19

# Separator after an id in serialized groups: within a side, or ending a side, a group or a text.
_SEPARATORS = (",", "|", ";", "")

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SPILL_SCHEMA = f"""slot int, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)}, groups string,
    spill bigint, radix int, counts array<binary>, records array<binary>"""
_SPILL_FIELDS = [
    ("slot", pa.int32()),
    *((name, pa.int64()) for name in _COUNT_COLUMNS),
    ("groups", pa.string()),
    ("spill", pa.int64()),
    ("radix", pa.int32()),
    ("counts", pa.list_(pa.binary())),
    ("records", pa.list_(pa.binary())),
]


@dataclass(frozen=True)
class Alignment:
    """The result of ``align_tokenizers``.

    ``documents`` has each ``doc_id`` with its token, group and link counts (``n_a``, ``n_b``,
    ``n_groups``, ``n_links``), the number of links that are best matches (``n_best``), the sum of
    its links' corpus-wide counts (``count_sum``), and its ``groups``, formatted as ``1,2|7;3|8,9``.

    ``pairs`` maps one vocabulary to the other. It has each linked ``a_id`` and ``b_id``, their link
    count (``links``), and whether that count is the maximum for the B id (``is_best``).
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a: Encoder,
    b: Encoder,
    *,
    condense: Callable[[Column], Column] = lambda groups: groups,
    spill_links: int = 1 << 22,
    fan_in: int = 64,
) -> Alignment:
    """Align the tokens of ``a`` and ``b`` over each full ``text`` and count their links.

    A text that is null, empty, or not reproduced byte for byte by both tokenizers gets zero counts
    and empty groups. Every row is counted, including duplicates and rows without an id. All pairs
    tied for a B id's maximum are marked best. Other columns are ignored, and empty input produces
    empty results.

    Serialized groups are several times longer than the text; ``condense`` can shrink them before
    they are stored. A task spills after ``spill_links`` links, and each merge combines about
    ``fan_in`` runs.
    """
    if max(len(a.token_bytes), len(b.token_bytes)) > 1 << pair_runs.ID_BITS:
        raise ValueError(f"a vocabulary holds at most {1 << pair_runs.ID_BITS} ids")
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    schema = f"{docs.select('doc_id').schema.toNullable().toDDL()}, {_SPILL_SCHEMA}"
    aligned_df = map_batches(
        docs.select("doc_id", "text"),
        partial(_spill_sorted_runs, a, b, spill_links),
        schema,
    )
    spilled_df = materialize(aligned_df.withColumn("groups", condense(F.col("groups"))))

    runs = spilled_df.where("radix IS NOT NULL").select(
        "spill", "radix", "counts", "records"
    )
    num_spills = runs.select("spill").distinct().count()
    totals = _merge_runs(runs, num_spills, fan_in)
    scores = _score_documents(runs, totals, max(math.ceil(num_spills / fan_in), 1))
    documents = (
        spilled_df.where("radix IS NULL")
        .join(scores, ["spill", "slot"], "left")
        .fillna(0, ["n_best", "count_sum"])
        .select("doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups")
    )
    pairs = map_batches(
        totals, _unpack_pair_counts, "a_id int, b_id int, links bigint, is_best boolean"
    )
    return Alignment(documents, pairs)


class _TokenOverlaps:
    """Token ids, links and groups for a batch of texts encoded with two tokenizers."""

    def __init__(self, texts: pa.Array, a: Encoder, b: Encoder):
        content = a.prepared(texts)
        encodings = [(encoder, encoder.encode(texts)) for encoder in (a, b)]
        is_lossless = np.ones(len(texts), bool)
        for encoder, ids in encodings:
            is_lossless &= np.asarray(
                pc.equal(concat_rows(encoder.token_bytes, ids), content)
            )
        self.a, self.b = (ids.where(ids.spread(is_lossless)) for _, ids in encodings)

        # Exactly one token pair overlaps between consecutive boundaries from either tokenizer.
        end_flags = np.zeros(content.total_values_length + 1, np.uint8)
        for bit, (encoder, ids) in enumerate([(a, self.a), (b, self.b)]):
            lengths = pc.binary_length(encoder.token_bytes).to_numpy()
            end_flags[np.cumsum(lengths[ids.values])] += 1 << bit
        end_flags = end_flags[np.flatnonzero(end_flags != 0)]
        self._a_at, self._b_at = (
            np.cumsum(ends, dtype=np.int64) - ends
            for ends in (end_flags & 1, end_flags >> 1)
        )
        group_ends = np.flatnonzero(end_flags == 3)
        self._a_lasts, self._b_lasts = self._a_at[group_ends], self._b_at[group_ends]

        n_groups = np.diff(np.searchsorted(self._a_lasts, self.a.offsets))
        n_links = self.a.sizes + self.b.sizes - n_groups
        self.sizes = dict(
            zip(
                _COUNT_COLUMNS,
                (self.a.sizes, self.b.sizes, n_groups, n_links),
                strict=True,
            )
        )

    def links(self, slots: np.ndarray) -> np.ndarray:
        link_slots = np.repeat(slots, self.sizes["n_links"])
        return pair_runs.encode_link_keys(
            self.a.values[self._a_at], self.b.values[self._b_at], link_slots
        )

    def groups(self, vocabulary_size: int) -> pa.Array:
        a_symbols, b_symbols = (
            ids.values * len(_SEPARATORS) for ids in (self.a, self.b)
        )
        a_symbols[self._a_lasts] += _SEPARATORS.index("|")
        b_symbols[self._b_lasts] += _SEPARATORS.index(";")
        b_symbols[self.b.offsets[1:][self.b.sizes > 0] - 1] |= _SEPARATORS.index("")
        side_sizes = np.diff(
            np.stack([self._a_lasts, self._b_lasts], axis=1), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(side_sizes)), side_sizes.ravel())
        symbols = np.empty(len(is_a), np.uint32)
        symbols[np.flatnonzero(is_a)], symbols[np.flatnonzero(~is_a)] = (
            a_symbols,
            b_symbols,
        )
        interleaved = Ragged(symbols, self.a.offsets + self.b.offsets)
        return concat_rows(_build_symbol_table(vocabulary_size), interleaved).cast(
            pa.string()
        )


@lru_cache(maxsize=1)
def _build_symbol_table(vocabulary_size: int) -> pa.Array:
    symbols = (
        f"{i}{separator}" for i in range(vocabulary_size) for separator in _SEPARATORS
    )
    return pa.array(symbols, pa.large_binary())


def _spill_sorted_runs(
    a: Encoder, b: Encoder, spill_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, with its spill id and slot, and one row per spilled run."""
    vocabulary_size = max(len(a.token_bytes), len(b.token_bytes))
    spill_id, link_buffer, used_slots = TaskContext.get().partitionId() << 32, [], 0

    def flush_buffer() -> pa.RecordBatch:
        link_keys = np.concatenate(link_buffer)
        link_buffer.clear()
        rows = [
            {"spill": spill_id, "radix": radix, "counts": counts, "records": records}
            for radix, counts, records in pair_runs.write_runs(link_keys)
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    for docs in iter_text_chunks(batches, _CHUNK_BYTES, _NUM_SLOTS):
        schema = pa.schema([("doc_id", docs["doc_id"].type), *_SPILL_FIELDS])
        if (
            used_slots + len(docs) > _NUM_SLOTS
            or sum(map(len, link_buffer)) >= spill_links
        ):
            yield flush_buffer()
            spill_id, used_slots = spill_id + 1, 0
        overlaps = _TokenOverlaps(docs["text"], a, b)
        slots = np.arange(
            used_slots, used_slots := used_slots + len(docs), dtype=np.int32
        )
        link_buffer.append(overlaps.links(slots))
        columns = {
            field.name: pa.nulls(len(docs), field.type) for field in schema
        } | overlaps.sizes
        columns |= {
            "doc_id": docs["doc_id"],
            "groups": overlaps.groups(vocabulary_size),
        }
        yield pa.record_batch(
            columns | {"spill": np.full(len(docs), spill_id), "slot": slots}, schema
        )
    if link_buffer:
        yield flush_buffer()


def _merge_runs(runs: DataFrame, num_spills: int, fan_in: int) -> DataFrame:
    """Merge runs into one corpus-wide ``counts`` row per ``radix``, bounded by vocabulary sizes."""
    level_df = runs.select("radix", "spill", "counts")
    num_buckets = num_spills
    while True:
        num_buckets = max(math.ceil(num_buckets / fan_in), 1)
        bucketed_df = extend(
            level_df,
            spill=f"pmod(xxhash64(spill), {num_buckets}) * {_NUM_RADIXES} + radix",
        )
        level_df = map_groups(
            bucketed_df, "spill", _merge_groups, bucketed_df.schema.toDDL()
        )
        if num_buckets == 1:
            return materialize(level_df.drop("spill"))


def _merge_groups(runs: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(bounds):
        pages = list(pair_runs.merge_counts(runs["counts"][start:end].to_pylist()))
        merged = pa.array([pages], runs["counts"].type)
        yield runs[start : start + 1].drop_columns("counts").append_column(
            "counts", merged
        )


def _score_documents(runs: DataFrame, totals: DataFrame, num_buckets: int) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` by spill and slot, replicating totals to each bucket."""
    replicated_totals = extend(
        totals, group=f"explode(sequence(0L, {num_buckets - 1}L))"
    )
    combined_df = (
        extend(runs, group=f"pmod(xxhash64(spill), {num_buckets})")
        .unionByName(replicated_totals, allowMissingColumns=True)
        .repartition("radix", "group")
        .sortWithinPartitions("radix", "group", F.asc_nulls_first("spill"))
    )
    contributions = map_batches(combined_df, _score_runs, "spill bigint, share binary")
    schema = "spill bigint, slot int, n_best bigint, count_sum bigint"
    return map_groups(contributions, "spill", _sum_contributions, schema)


def _score_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.to_pylist():
            if run["spill"] is None:
                scorer = pair_runs.Scorer(run["counts"])
            else:
                contribution = scorer.contributions(run["counts"], run["records"])
                yield pa.record_batch(
                    {"spill": [run["spill"]], "share": [contribution]}
                )


def _sum_contributions(
    shares: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(bounds):
        n_best, count_sum = pair_runs.sum_contributions(
            shares["share"][start:end].to_pylist()
        )
        spill_ids = pa.repeat(shares["spill"][start], len(n_best))
        slots = np.arange(len(n_best))
        columns = [spill_ids, slots.astype(np.int32), n_best, count_sum]
        yield pa.record_batch(columns, ["spill", "slot", "n_best", "count_sum"])


def _unpack_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages in batch["counts"]:
            totals = pair_runs.PairCounts.from_pages(pages.as_py())
            columns = [*(ids.astype(np.int32) for ids in totals.ids()), totals.links]
            names = ["a_id", "b_id", "links", "is_best"]
            yield pa.record_batch([*columns, totals.are_best()], names)
