"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, represented as positional shingles. A
document span of the same length *contains* a window if enough shingles match at the same positions.
Such a span must include one of the window's rarest shingles (its prefix), so only those are joined
to the corpus. Length and position filters prune the candidate spans, and the rest are verified
shingle by shingle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Shingles
are compared by 64-bit hash. A null text has no words, and an item without words has no windows. The
corpus is read twice and never shuffled, and there is no limit on benchmark size or text length. An
empty corpus returns no rows, and an empty benchmark flags no documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.llm.batches import map_column, map_texts, struct_of
from ledgersieve.llm.bloom import BloomFilter
from ledgersieve.llm.ragged import Ragged, slices
from ledgersieve.llm.sieve import without
from ledgersieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    shingles,
    tokenize_and_hash,
    encode_texts,
)
from ledgersieve.storage import materialize

# Distinguishes rows even when ids are null or duplicated.
_ROW_KEY = "struct(doc_id, xxhash64(text) AS digest)"
_OCCURRENCE_FIELDS = (
    "width: int, shingle: bigint, position: bigint, around: array<bigint>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item; a shorter item is a single window.
    At least ``containment_percent`` of its shingles must match, so 100 requires an exact match. A
    document is contaminated if matched windows cover at least ``hit_percent`` of its words and at
    least one word.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.window_words:
            raise ValueError("a shingle needs a word, and must fit into a window")
        if not 0 < self.containment_percent <= 100:
            raise ValueError("the containment must be from 1 to 100 percent")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each row of ``docs`` (doc_id, text) against ``benchmark`` (item_id, text).

    Returns one row per input row with doc_id, n_words, n_hit (words in matched windows), item_ids
    (sorted, distinct, non-null), passages (zero-based ranges of matched words) and contaminated.
    Rows with duplicate or null ids are each evaluated on their own text.
    """
    return _compute_contamination(docs, benchmark, rule).select(
        "row.doc_id", "n_words", "n_hit", "item_ids", "passages", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove contaminated rows from ``docs``, preserving all columns."""
    contaminated_keys = materialize(
        _compute_contamination(docs, benchmark, rule)
        .where("contaminated")
        .select("row")
    )
    return without(docs, F.expr(_ROW_KEY), contaminated_keys)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    docs = docs.select("doc_id", "text")
    item_windows = materialize(_build_item_windows(benchmark, rule))
    windows = item_windows.select("width", "shingles").distinct()
    widths = item_windows.agg(F.collect_set("width")).first()[0] or [rule.shingle_words]
    prefixes = materialize(_select_prefix_shingles(docs, windows, widths, rule))
    scanned = materialize(
        _scan_documents(docs, BloomFilter.of(prefixes, "shingle"), widths, rule)
    )

    radius_sql = (
        f"IF(width = {rule.shingle_words}, {rule.window_words - rule.shingle_words}, 0)"
    )
    span_sql = (
        f"slice(around, int(least(position, {radius_sql})) - place + 1, size(shingles))"
    )
    match_count_sql = (
        f"size(filter(zip_with({span_sql}, shingles, (a, b) -> a = b), same -> same))"
    )
    matched_spans = materialize(
        scanned.select("row", "n_words", F.inline("sightings"))
        .join(prefixes, ["width", "shingle"])
        .withColumn("start", F.expr("position - place"))
        .withColumn("end", F.expr("start + size(shingles) + width - 1"))
        .where("n_words >= end - start")
        .where(
            f"IF(start >= 0 AND end <= n_words, {match_count_sql} >= required, false)"
        )
        .select("row", "start", "end", "width", "shingles")
    )
    matched_items = (
        matched_spans.select("row", "width", "shingles")
        .distinct()
        .join(item_windows, ["width", "shingles"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = _passages(matched_spans).join(matched_items, "row")
    return (
        scanned.select("row", "n_words")
        .join(hits, "row", "left")
        .fillna({"n_hit": 0})
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("item_ids", "passages")}
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {rule.hit_percent} * n_words"),
        )
    )


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return (item_id, width, shingles) per window. Very short items get one narrower shingle."""

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(batch["text"])
        window_batches = []
        for width in range(1, rule.shingle_words + 1):
            hashes = shingles(words, width)
            uses_width = np.minimum(words.sizes, rule.shingle_words) == width
            last_start = np.where(
                uses_width, np.maximum(words.sizes - rule.window_words, 0), -1
            )
            starts = np.flatnonzero(hashes.places() <= hashes.spread(last_start))
            item_idx = hashes.owners()[starts]
            sizes = np.minimum(words.sizes[item_idx], rule.window_words) - width + 1
            columns = {
                "item_id": batch["item_id"].take(item_idx),
                "width": np.full(len(item_idx), width, np.int32),
                "shingles": slices(hashes.values, starts, sizes).to_arrow(),
            }
            window_batches.append(pa.record_batch(columns))
        return pa.concat_batches(window_batches)

    items = benchmark.select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    return map_texts(
        items, extract_windows, f"item_id {id_type}, width int, shingles array<bigint>"
    ).distinct()


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, widths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Select each window's prefix shingles: those with the lowest corpus frequency."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("place", "shingle")
    )
    bloom_filter = BloomFilter.of(window_shingles, "shingle")

    def count_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(batch["text"])
        hashes = np.concatenate([shingles(words, width).values for width in widths])
        unique_hashes, counts = np.unique(
            hashes[bloom_filter.passing(hashes)], return_counts=True
        )
        return pa.record_batch({"shingle": unique_hashes, "occurrences": counts})

    frequencies = (
        map_texts(
            docs.select("text"), count_shingles, "shingle bigint, occurrences bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    partition_spec = Window.partitionBy("width", "shingles")
    frequency_window = partition_spec.orderBy("occurrences", "shingle", "place")
    min_matches = F.expr(f"(size(shingles) * {rule.containment_percent} + 99) DIV 100")
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("required", min_matches)
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank <= size(shingles) - required + 1 AND occurrences > 0")
        .select("width", "shingle", "place", "shingles", "required")
    )


def _scan_documents(
    docs: DataFrame,
    bloom_filter: BloomFilter,
    widths: list[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Return each row's word count and candidate prefix matches with their surrounding shingles."""

    def find_occurrences(words: Ragged, width: int) -> pa.RecordBatch:
        hashes = shingles(words, width)
        positions = bloom_filter.passing(hashes.values)
        text_idx = np.searchsorted(hashes.offsets, positions, side="right") - 1
        radius = rule.window_words - width if width == rule.shingle_words else 0
        start = np.maximum(positions - radius, hashes.offsets[text_idx])
        end = np.minimum(positions + radius + 1, hashes.offsets[text_idx + 1])
        columns = {
            "text": text_idx,
            "width": np.full(len(positions), width, np.int32),
            "shingle": hashes.values[positions],
            "position": positions - hashes.offsets[text_idx],
            "around": slices(hashes.values, start, end - start).to_arrow(),
        }
        return pa.record_batch(columns)

    def scan(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        occurrences = pa.concat_batches(
            [find_occurrences(words, width) for width in widths]
        )
        occurrences = occurrences.sort_by("text")
        offsets = np.searchsorted(
            occurrences["text"], np.arange(len(texts) + 1)
        ).astype(np.int32)
        by_text = pa.ListArray.from_arrays(
            offsets, occurrences.drop_columns("text").to_struct_array()
        )
        return struct_of(n_words=words.sizes, sightings=by_text)

    result = map_column(
        "text", scan, f"n_words bigint, sightings array<struct<{_OCCURRENCE_FIELDS}>>"
    )
    return docs.select(F.expr(_ROW_KEY).alias("row"), result.alias("scan")).select(
        "row", "scan.*"
    )


def _passages(matched_spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans into passages and count the words covered."""
    span_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matched_spans.select("row", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(span_window))
        .groupBy("row", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
        )
    )


def _words(texts: pa.Array) -> Ragged:
    return tokenize_and_hash(encode_texts(texts), ALPHANUMERIC_TRANSLATION).hashes
