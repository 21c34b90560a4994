"""Queries that run each operator on a directory of corpus tables, given (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.llm.alignment import align_tokenizers
from ledgersieve.llm.best_fit import Capacity
from ledgersieve.llm.blocking import Similarity
from ledgersieve.llm.decontamination import find_contamination
from ledgersieve.llm.encoders import Encoder, tokenizer_file
from ledgersieve.llm.jaccard import jaccard_join
from ledgersieve.llm.language import LanguageModel, train_language_model
from ledgersieve.llm.licenses import find_licenses
from ledgersieve.llm.neighbours import nearest_neighbours
from ledgersieve.llm.packing import split_into_pieces, pack_pieces
from ledgersieve.llm.quality import QualityModel, train_quality_model
from ledgersieve.llm.quotation import format_conversations
from ledgersieve.llm.search import search
from ledgersieve.llm.sharding import assign_shards, text_size
from ledgersieve.llm.site_templates import extract_main_text

QUALITY_THRESHOLD = 0.3

# Holdout predicates. These documents' labels are excluded from training to measure accuracy.
_HELD_OUT_FOR_QUALITY = "crc32(CAST(doc_id AS string)) % 5 <=> 0"
_HELD_OUT_FOR_LANGUAGE = "crc32(CAST(doc_id AS string)) % 4 <=> 2"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.where(f"NOT ({_HELD_OUT_FOR_QUALITY})"))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    return train_language_model(docs.where(f"NOT ({_HELD_OUT_FOR_LANGUAGE})"))


def tokenize_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ids, token count and whether it round-trips losslessly.

    The model defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.
    """
    # Import lazily so that the other operators do not require the sentencepiece package.
    from ledgersieve.llm.tokenization import Tokenizer

    path = model_path or tokenizer_file("piece_bpe_32k.model")
    encoded = Tokenizer.from_file(path).encode_and_verify("text")
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.ids",
        F.coalesce(F.array_size("encoded.ids"), F.lit(0))
        .cast("bigint")
        .alias("n_tokens"),
        "encoded.lossless",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a ChatML transcript, in reply order and with quotes removed."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and the matching passages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_licenses("text").alias("matches")).selectExpr(
        "doc_id", "array_sort(array_distinct(matches.license)) AS licenses", "matches"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of those whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with the default SentencePiece model and verify the round trip."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest_of_list("item_ids").alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, each a contiguous doc_id range."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    doc_sizes = docs.select(
        "doc_id", text_size().alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(doc_sizes, 16, ["doc_id"], F.col("size")).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        F.expr(_HELD_OUT_FOR_QUALITY).alias("held_out"),
        fit_quality_model(docs, data_dir).score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, Similarity(words=4, percent=85)).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", fit_language_model(docs).identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        f"{_HELD_OUT_FOR_LANGUAGE} AS held_out",
        "found.lang AS lang_pred",
        "found.score",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search(docs, read_corpus_table(spark, data_dir, "benchmark"), k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return their placements and checksums."""
    encoder = Encoder.from_file(tokenizer_file("word_bpe_49k.json"), by_word=True)
    docs = read_corpus_table(spark, data_dir, "documents")
    capacity = Capacity(tokens=4096)
    pieces = split_into_pieces(docs, encoder, capacity, end_id=1)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level BPE and SentencePiece tokenizations of each document."""
    byte_encoder, piece_encoder = (
        Encoder.from_file(path, leading_space=True, plain_specials=True, by_word=True)
        for path in map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    aligned = align_tokenizers(
        docs, byte_encoder, piece_encoder, condense=_digest_unless_empty
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def _digest_unless_empty(text: Column) -> Column:
    return F.when(text != "", F.sha2(text, 256)).otherwise(text)


def _digest_of_list(column: str) -> Column:
    sorted_strings = F.sort_array(F.col(column).cast("array<string>"))
    return F.sha2(F.array_join(sorted_strings, ","), 256)
