"""Match each quote to its source among all earlier messages, using only Spark SQL.

The source is the most recent message that contains the quote verbatim. This takes a single as-of
lookup on the quote's hash, however repetitive the thread is. For an edited quote, the source is the
message with the largest overlap, with ties broken by recency. Passages unique to one earlier
message (``unmistakable``) take priority; the rest only break ties. Later messages are ignored.

Joining edited quotes to all candidate sources would be quadratic when a thread repeats a passage.
Instead, passages are bucketed into tiers by message frequency, and each quote runs one search per
tier: messages containing its passages in that tier are scored against those passages and all its
more frequent ones. A candidate gets its full score in the tier of its rarest matching passage.
Identical searches are deduplicated, so quotes that differ only in their rarer passages share the
work for the frequent ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import extend, named
from ledgersieve.llm.sieve import split_by_membership
from ledgersieve.storage import materialize

_PASSAGE = ["passage", "weight"]


def find_sources(
    quotes: DataFrame, written: DataFrame, excerpts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return quote sources (key, level, source) and the blocks at least half matched (key, block).

    ``quotes`` and ``written`` have a message ``key``, a ``passage`` and its ``weight``. ``quotes``
    also has ``block`` and ``level``, with their ``size`` and ``wording``. ``excerpts`` has the
    ``wording`` hashes of each key's own text. Keys sort chronologically. Duplicate rows count once.
    """
    written = materialize(written.select("key", *_PASSAGE).distinct())
    matched = quotes.join(_index_passage_sources(written), _PASSAGE).where(
        "first < key"
    )
    entry = "struct(tier, passage, weight, IF(sole IS NULL, 0, weight) AS unmistakable)"
    is_half_matched = (
        "2 * aggregate(passages, 0L, (total, p) -> total + p.weight) >= size"
    )
    aggregated = (
        extend(matched, sole="IF(second < key, NULL, first)")
        .repartition("key")
        .groupBy("key", "level", "block", "size", "wording")
        .agg(
            *named(
                earliest="min(sole)",
                latest="max(sole)",
                passages=f"collect_set({entry})",
            )
        )
        .groupBy("key", "level")
        .agg(
            *named(
                found=f"collect_set(IF({is_half_matched}, block, NULL))",
                source="IF(min(earliest) = max(latest), min(earliest), NULL)",
                wording="IF(min(wording) = max(wording), min(wording), NULL)",
                passages="sort_array(array_distinct(flatten(collect_list(passages))))",
            )
        )
    )
    # Skip the search when all single-source passages come from the same message.
    aggregated = materialize(
        extend(aggregated, passages="IF(source IS NULL, passages, NULL)")
    )
    matched_blocks = aggregated.selectExpr("key", "explode(found) AS block")
    sources = aggregated.where("source IS NOT NULL").select("key", "level", "source")
    ambiguous = aggregated.where("source IS NULL")
    if ambiguous.isEmpty():
        return sources, matched_blocks

    verbatim = materialize(
        _find_exact_matches(ambiguous.where("wording IS NOT NULL"), excerpts)
    )
    edited = materialize(ambiguous.join(verbatim, ["key", "level"], "left_anti"))
    if not edited.isEmpty():
        searches = _build_tiered_searches(edited)
        best = _with_best_prior_score(
            searches.select("search", "key", "level"), _scores(searches, written)
        )
        sources = sources.union(
            best.groupBy("key", "level").agg(*named(source="max(score).key"))
        )
    return sources.union(verbatim), matched_blocks


def _find_exact_matches(quotes: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Find the latest earlier message matching each quote in full, dropping unmatched quotes."""
    search = named(search="struct(key.conv_id, wording)")
    lookups = quotes.select(*search, "key", "level")
    # Spark pushes down the first filter, so it runs before any text is exploded into excerpts.
    pruned, _ = split_by_membership(
        excerpts, F.col("key.conv_id"), quotes.select("key.conv_id")
    )
    candidates, _ = split_by_membership(
        pruned, F.col("wording"), quotes.select("wording")
    )
    scored = _with_best_prior_score(
        lookups, candidates.select(*search, "key", *named(score="key")).distinct()
    )
    return scored.where("score IS NOT NULL").selectExpr(
        "key", "level", "score AS source"
    )


def _index_passage_sources(written: DataFrame) -> DataFrame:
    """Return each passage's first two source messages and its tier (log2 of its message count)."""
    first_two = "slice(sort_array({}), 1, 2)".format
    stats = (
        written.withColumn("part", F.spark_partition_id())
        .groupBy(*_PASSAGE, "part")
        .agg(*named(keys=first_two("collect_list(key)"), writers="count(*)"))
        .groupBy(*_PASSAGE)
        .agg(
            *named(
                keys=first_two("flatten(collect_list(keys))"),
                tier="int(log2(sum(writers)))",
            )
        )
    )
    # Materialize so that Spark can split the skewed join when a whole thread quotes one passage.
    return materialize(
        extend(stats, first="keys[0]", second="get(keys, 1)").drop("keys")
    )


def _build_tiered_searches(quotes: DataFrame) -> DataFrame:
    """Build one search per quote and tier.

    ``leads`` holds the quote's passages in that tier, and ``commoner`` its more frequent ones.
    """
    tiers = quotes.selectExpr("*", "explode(array_distinct(passages.tier)) AS tier")
    searches = extend(
        tiers,
        leads="filter(passages, p -> p.tier = tier)",
        commoner="filter(passages, p -> p.tier > tier)",
    )
    return extend(
        searches, search="struct(key.conv_id, xxhash64(leads, commoner) AS digest)"
    )


def _scores(searches: DataFrame, written: DataFrame) -> DataFrame:
    """For each distinct search, score every message that contains one of its ``leads``."""
    searches = materialize(
        searches.select("search", "leads", "commoner").dropDuplicates(["search"])
    )
    sums = named(unmistakable="sum(unmistakable)", weight="sum(weight)")
    probes = searches.selectExpr("search", "inline(leads)")
    candidates = materialize(
        probes.join(written, _PASSAGE).groupBy("search", "key").agg(*sums)
    )
    frequent_matches = (
        candidates.select("search", "key")
        .join(searches.selectExpr("search", "inline(commoner)"), "search")
        .join(written, ["key", *_PASSAGE], "left_semi")
        .select(candidates.columns)
    )
    totals = candidates.union(frequent_matches).groupBy("search", "key").agg(*sums)
    return totals.select(
        "search", "key", *named(score="struct(unmistakable, weight, key)")
    )


def _with_best_prior_score(searches: DataFrame, scores: DataFrame) -> DataFrame:
    """Add to each row of ``searches`` the maximum score for its search among smaller keys.

    Rows are range-partitioned into slices, each seeded with the maximum score of the preceding
    slices. This avoids skew, as no single task receives all the rows of a frequent search.
    """
    rows = searches.unionByName(scores, allowMissingColumns=True)
    sliced = materialize(
        extend(rows.repartitionByRange("search", "key"), slice="spark_partition_id()")
    )
    prior = "PARTITION BY search ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_maxima = sliced.groupBy("search", "slice").agg(*named(score="max(score)"))
    seed_scores = extend(slice_maxima, score=f"max(score) OVER ({prior})")
    # Nulls sort first, so the seed row comes first and a message's quote precedes its own text.
    running_window = (
        "PARTITION BY search, slice ORDER BY key, score ROWS UNBOUNDED PRECEDING"
    )
    rows = sliced.unionByName(seed_scores, allowMissingColumns=True)
    return extend(rows, score=f"max(score) OVER ({running_window})").where(
        "level IS NOT NULL"
    )
