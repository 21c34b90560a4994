"""Top-k lexical search with exact integer BM25 scores.

Queries are sent to the executors in size-bounded blocks. For each block, one scan converts the
documents to term frequency vectors over the block's vocabulary, from which Spark aggregates corpus
statistics. Each task then ranks its own documents with ``norm_buckets``. Only each task's top-k
hits per query are shuffled, never text or posting lists, so common terms do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend, named, quoted
from ledgersieve.llm.batches import map_batches, map_texts
from ledgersieve.llm.norm_buckets import TopKInnerProducts, Vectors
from ledgersieve.llm.ragged import Ragged
from ledgersieve.llm.words import ALPHANUMERIC_TRANSLATION, tokenize_to_bytes
from ledgersieve.operators.skew import with_running_sums
from ledgersieve.storage import freeing_stages, create_scratch_folder, materialize

# Approximate bytes of term frequency vectors that a task buffers and sorts by norm at a time.
_WINDOW_BYTES = 16 << 20
# Number of groups for the partial top-k merge, so no single task merges every partition's hits.
_MERGE_GROUPS = 256

_TERM_COUNTS_SCHEMA = (
    "doc_id bigint, length bigint, terms array<int>, counts array<int>"
)
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in percent. Integer scores make sums order-independent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, doc_freqs: Iterable[int], num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        idfs = (math.log((2 * num_docs + 2) / (2 * freq + 1)) for freq in doc_freqs)
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def dampings(
        self, doc_lengths: Iterable[int], num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor times k1, in thousandths."""
        b = self.b_percent
        length_norms = [
            100 - b + b * length * num_docs // total_terms for length in doc_lengths
        ]
        return self.k1_tenths * np.array(length_norms, np.int64)

    def saturations(self, term_freqs: np.ndarray, dampings: np.ndarray) -> np.ndarray:
        """Return the saturation factor for each term frequency, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + dampings)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    *,
    query_id: str = "item_id",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Both inputs need a ``text`` column, with no length limit; extra columns are ignored. Terms are
    runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Repeated
    query terms count once per occurrence. Only positive scores are returned, and ties are broken
    by ascending ``doc_id``.

    Queries with null or empty text return no hits, and such documents are excluded from the corpus
    statistics. All other document rows, including duplicates, count toward the statistics and are
    ranked independently, except that rows with a null id are not ranked. Query rows are
    deduplicated, and an id with multiple texts gets one ranking per text. The result is empty if
    either input is empty.

    The documents are scanned once per ``block_bytes`` of query text.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_queries = (
        queries.select(*named(id=quoted(query_id)), "text")
        .where("text != ''")
        .distinct()
    )
    numbered = materialize(
        distinct_queries.withColumn("query", F.monotonically_increasing_id())
    )
    with_offsets = with_running_sums(
        numbered, [], ["query"], bytes_so_far="bigint(octet_length(text))"
    )
    query_blocks = materialize(
        extend(with_offsets, block=f"bytes_so_far DIV {block_bytes}")
    )

    texts = docs.select(*named(doc_id="bigint(doc_id)"), "text")
    hits_dir = create_scratch_folder(docs.sparkSession, "hits")
    for (block_id,) in query_blocks.select("block").distinct().collect():
        with freeing_stages():
            block_hits = _top_k_per_partition(
                texts, query_blocks.where(f"block = {block_id}"), k, scoring
            )
            block_hits.write.parquet(f"{hits_dir}/{block_id}")
    hits = docs.sparkSession.read.schema(_HITS_SCHEMA).parquet(
        hits_dir, recursiveFileLookup=True
    )
    salted_hits = extend(hits, group=f"pmod(xxhash64(doc_id), {_MERGE_GROUPS})")
    top_hits = _rank_top_k(_rank_top_k(salted_hits, "query, group", k), "query", k)
    with_query_ids = top_hits.join(numbered.select("query", "id"), "query")
    return with_query_ids.select(*named(**{query_id: "id"}), "rank", "doc_id", "score")


def _top_k_per_partition(
    docs: DataFrame, query_block: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    queries = query_block.select("query", "text").toArrow()
    texts = queries["text"].combine_chunks()
    query_ids = queries["query"].to_numpy()
    vocabulary = pc.unique(tokenize_to_bytes(texts, ALPHANUMERIC_TRANSLATION).values)
    _, query_vectors = _count_terms(texts, vocabulary)

    term_counts = map_texts(
        docs, partial(_count_batch_terms, vocabulary), _TERM_COUNTS_SCHEMA
    )
    doc_vectors = materialize(term_counts.where("length > 0"))
    num_docs, total_terms = doc_vectors.selectExpr("count(*)", "sum(length)").first()
    idfs = scoring.weights(
        _document_frequencies(doc_vectors, len(vocabulary)), num_docs
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKInnerProducts(query_vectors, k)
        for batch in _coalesce_batches(batches):
            term_ids = Ragged.of(batch["terms"])
            term_freqs = Ragged.of(batch["counts"]).values
            dampings = scoring.dampings(
                batch["length"].to_pylist(), num_docs, total_terms
            )
            impacts = idfs[term_ids.values] * scoring.saturations(
                term_freqs, term_ids.spread(dampings)
            )
            top_k.offer(batch["doc_id"].to_numpy(), Vectors(term_ids, impacts))
        hit_idx = np.nonzero(top_k.scores)
        yield pa.record_batch(
            {
                "query": query_ids[hit_idx[0]],
                "doc_id": top_k.ids[hit_idx],
                "score": top_k.scores[hit_idx],
            }
        )

    return map_batches(
        doc_vectors.where("doc_id IS NOT NULL"), rank_partition, _HITS_SCHEMA
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, Vectors]:
    """Return each text's token count and sparse term frequency vector over ``vocabulary``."""
    tokens = tokenize_to_bytes(texts, ALPHANUMERIC_TRANSLATION)
    vocab_size = max(len(vocabulary), 1)
    term_ids = pc.index_in(tokens.values, vocabulary).fill_null(-1).to_numpy()
    all_terms = Ragged(term_ids, tokens.offsets.to_numpy())
    in_vocab = all_terms.where(term_ids >= 0)
    flat_idx, counts = np.unique(
        in_vocab.owners() * vocab_size + in_vocab.values, return_counts=True
    )
    offsets = np.searchsorted(flat_idx, np.arange(len(texts) + 1) * vocab_size)
    return all_terms.sizes, Vectors(
        Ragged((flat_idx % vocab_size).astype(np.int32), offsets), counts
    )


def _count_batch_terms(vocabulary: pa.Array, docs: pa.RecordBatch) -> pa.RecordBatch:
    lengths, vectors = _count_terms(docs["text"], vocabulary)
    counts = Ragged(vectors.values.astype(np.int32), vectors.coordinates.offsets)
    columns = [
        docs["doc_id"],
        lengths,
        vectors.coordinates.to_arrow(),
        counts.to_arrow(),
    ]
    return pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])


def _document_frequencies(doc_vectors: DataFrame, vocab_size: int) -> list[int]:
    """Collect each query term's document frequency. Result size is independent of corpus size."""
    doc_counts = (
        doc_vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return doc_freqs.tolist()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _WINDOW_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _rank_top_k(hits: DataFrame, partition_keys: str, k: int) -> DataFrame:
    rank_sql = (
        f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, doc_id)"
    )
    return extend(hits, rank=rank_sql).where(f"rank <= {k}")
