"""Corpus pipeline: quality and language filtering, deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the directory of the corpus tables: documents, labels and benchmark. The four filters
preserve the input schema, including extra columns, and return empty output for empty input.
No stage truncates text, and only the deduplication stage treats identical rows differently.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.llm import queries
from ledgersieve.llm.decontamination import drop_contaminated
from ledgersieve.llm.jaccard import drop_near_duplicates
from ledgersieve.storage import freeing_stages, save_table, create_scratch_folder

MIN_LANGUAGE_SCORE = 0.3
MIN_FAMILIARITY_SCORE = 0.75


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including null and blank texts."""
    return docs.where(
        queries.fit_quality_model(docs, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with low language identification confidence.

    With few languages one always scores high, so texts spelled unlike any of them are also dropped.
    If there are no language labels to train on, only texts without letters are dropped.
    """
    model = queries.fit_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return docs.where(
        model.recognizes("text", MIN_LANGUAGE_SCORE, MIN_FAMILIARITY_SCORE)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping each cluster's lowest id.

    Exact duplicate rows are kept once. Texts without words are not clustered.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, ids, n_tokens and lossless. Null text gives null ids."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, writing each result as Parquet to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with freeing_stages():
            docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
