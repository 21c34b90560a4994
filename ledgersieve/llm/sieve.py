"""Join wide rows to a narrow key table without shuffling rows that cannot match.

Small key tables are broadcast. For larger ones, a size-bounded Bloom filter is broadcast instead,
and only rows that pass it are shuffled for the exact join. The filter is itself a DataFrame, so
everything runs in Spark SQL. Both inputs are scanned more than once and should be materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.sizing import get_max_broadcast_rows

# A hash's low bits select a word; the six bits at each of these offsets select one bit in it.
HASH_BIT_OFFSETS = (28, 34, 40, 46, 52, 58)

# Sized for about 20 million keys. More keys only increase the false positive rate.
_MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4


def build_bloom_words(df: DataFrame, hashes: Column, num_words: int) -> DataFrame:
    """Return a Bloom filter's nonzero (word, bits) rows. ``num_words`` must be a power of two."""
    word_index = hashes.bitwiseAND(num_words - 1).alias("word")
    return df.groupBy(word_index).agg(F.bit_or(_bloom_mask(hashes)).alias("bits"))


def split_by_membership(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in single-column ``keys_df``, and the rest."""
    num_words = min(1 << (keys_df.count() // _KEYS_PER_WORD).bit_length(), _MAX_WORDS)
    bloom_df = F.broadcast(
        build_bloom_words(keys_df, F.xxhash64(keys_df[0]), num_words)
    )
    # Cast first: equal keys must have the same data type to produce the same hash.
    hashes = F.xxhash64(key.cast(keys_df.schema[0].dataType))
    all_bits_set = bloom_df["bits"].bitwiseOR(_bloom_mask(hashes)) == bloom_df["bits"]
    might_contain = (
        bloom_df["word"] == hashes.bitwiseAND(num_words - 1)
    ) & all_bits_set
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def inner_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Inner join on one shared column, using a broadcast or a Bloom prefilter."""
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), on)
    candidates_df, _ = split_by_membership(df, F.col(on), lookup_df.select(on))
    return candidates_df.join(lookup_df, on)


def without(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Left anti join: return rows whose ``key`` is null or not in single-column ``keys_df``."""
    keys_df = keys_df.toDF("__key")
    if _is_broadcastable(keys_df):
        return df.join(F.broadcast(keys_df), key == keys_df[0], "left_anti")
    candidates_df, unmatched_df = split_by_membership(df, key, keys_df)
    return unmatched_df.union(
        candidates_df.join(keys_df, key == keys_df[0], "left_anti")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= get_max_broadcast_rows(df.sparkSession)


def _bloom_mask(hashes: Column) -> Column:
    positions = (
        F.shiftright(hashes, offset).bitwiseAND(63).cast("int")
        for offset in HASH_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(Column.bitwiseOR, bits)
