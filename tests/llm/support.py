"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgersieve.llm.encoders import tokenizer_file

CORPUS_TABLES = (
    "documents",
    "embeddings",
    "benchmark",
    "labels",
    "pages",
    "conversations",
)
DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 ...",
    "\0",
    "\N{GRINNING FACE}" * 3,
    "\xc9T\xc9\r\n",
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def generate_words(rng: random.Random, n_words: int, syllables=_SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def scrambled_texts(seed: int) -> list[str]:
    """Generate random texts from tokenizer edge cases, such as whitespace and special tokens."""
    fragments = [
        *" " * 9,
        *"\n\n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u0301\u03a3\u0130\ufb01\0'.,;:!?7",
    ]
    fragments += ["the", "Word", "'s", "caf\xe9", "\u4e2d\u6587", "\N{GRINNING FACE}"]
    fragments += [
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "J\u030c",
        "abcdefghijklmnopqrstuvw",
    ]
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 40]))) for _ in range(400)
    ]


@cache
def library_encoder(
    name: str, spaced: bool = False
) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the whole text to the tokenizer library.

    If ``spaced``, the text gets a leading space and special tokens are encoded as plain text.
    """
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = spaced

    def encode(text: str | None) -> list[int]:
        return (
            tokenizer.encode(" " * spaced + text, add_special_tokens=False).ids
            if text
            else []
        )

    return encode


def create_partitioned_df(spark, schema: str, rows, parts: int = 3) -> DataFrame:
    """Create a DataFrame from tuples, with at most ``parts`` partitions."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = empty_df.limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, empty_df.schema).coalesce(parts)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def connect_corpus_views(corpus_dir) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in CORPUS_TABLES:
        conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return conn
