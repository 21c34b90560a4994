"""Sort reply trees into reading order using only Spark SQL.

Reading order is a preorder traversal with siblings sorted oldest first. An Euler tour of the tree
enters message m at step 2m and exits it at step 2m + 1, and a message's position is the number of
messages entered before it. Short threads build the tour in a single row with array functions. Long
threads can be arbitrarily skewed, so they are ranked with joins and never collected into one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sql import named
from ledgersieve.llm.numbering import with_row_number
from ledgersieve.sizing import stage_for_join, slice_rows
from ledgersieve.storage import materialize

_JUMPS_PER_PASS = 2


def assign_reading_order(links: DataFrame) -> DataFrame:
    """Compute message_no, reply_to, linked and position for each message.

    ``links`` has one row per message. ``key`` is a struct that starts with conv_id and sorts
    chronologically. ``source`` is the key of the earlier message being replied to; a null
    ``source`` defaults to the preceding message.
    """
    links = links.withColumn("thread", F.struct("key.conv_id"))
    # The array-based approach is quadratic in thread size.
    max_thread_size = int(slice_rows(links.sparkSession) ** 0.5)
    long_threads = stage_for_join(
        links.groupBy("thread").count().where(F.col("count") > max_thread_size)
    )
    ordered = _order_with_arrays(links.join(long_threads, "thread", "left_anti"))
    if long_threads.isEmpty():
        return ordered
    return ordered.union(
        _order_with_joins(links.join(long_threads, "thread", "left_semi"))
    )


def _order_with_arrays(links: DataFrame) -> DataFrame:
    parents_sql = """transform(sources, (source, m) ->
        IF(m = 0, NULL, coalesce(array_position(keys, source), m) - 1))"""
    # Insert each message's entry and exit steps just before its parent's exit step.
    index_sql = "int(array_position(steps, 2 * parent + 1))"
    tour_sql = f"""aggregate(array_compact(parents), array(0L, 1L), (steps, parent) ->
        array_insert(array_insert(steps, {index_sql}, size(steps) + 1L), {index_sql}, size(steps) + 0L))"""
    preorder_sql = (
        f"transform(filter({tour_sql}, step -> step % 2 = 0), step -> int(step DIV 2))"
    )
    messages_sql = f"""transform({preorder_sql}, (m, position) -> named_struct(
        'key', keys[m], 'message_no', bigint(m), 'reply_to', parents[m],
        'linked', sources[m] IS NOT NULL, 'position', bigint(position)))"""
    return (
        links.groupBy("thread")
        .agg(F.sort_array(F.collect_list(F.struct("key", "source"))).alias("links"))
        .select(*named(keys="links.key", sources="links.source"))
        .withColumn("parents", F.expr(parents_sql))
        .selectExpr(f"inline({messages_sql})")
    )


def _order_with_joins(links: DataFrame) -> DataFrame:
    numbered = with_row_number(links, "key")
    roots = stage_for_join(
        numbered.groupBy("thread").agg(*named(root="min(number)", size="count(*)"))
    )
    tree = materialize(
        numbered.join(roots, "thread")
        .join(numbered.select(*named(source="key", quoted="number")), "source", "left")
        .select(
            "key",
            "root",
            "size",
            *named(
                message="number",
                parent="IF(number > root, coalesce(quoted, number - 1), NULL)",
                linked="source IS NOT NULL",
            ),
        )
    )
    return tree.join(
        _compute_positions(tree.select("message", "parent", "size")), "message"
    ).select(
        "key",
        *named(message_no="message - root", reply_to="parent - root"),
        "linked",
        "position",
    )


def _compute_positions(tree: DataFrame) -> DataFrame:
    """Compute each message's preorder position by pointer jumping over the Euler tour."""
    max_thread_size = tree.agg(F.max("size")).first()[0]
    tour = _walk(tree)
    positions = tour.limit(0).select("step", "entered")
    jump_distance = 1
    while jump_distance < 2 * max_thread_size:
        for _ in range(_JUMPS_PER_PASS):
            tour = _jump_pointers(tour)
            jump_distance = 2 * jump_distance
        tour = materialize(tour)
        finished = tour.where(2 * F.col("size") <= jump_distance)
        positions = positions.union(finished.select("step", "entered"))
        tour = tour.where(2 * F.col("size") > jump_distance)
    entry_steps = positions.where("step % 2 = 0")
    return entry_steps.select(*named(message="step DIV 2", position="entered - 1"))


def _walk(tree: DataFrame) -> DataFrame:
    """Build the Euler tour: one row per step, with its predecessor and an entry flag."""
    siblings = with_row_number(tree, "parent", "message")
    prev_siblings = siblings.selectExpr(
        "parent", "number + 1 AS number", "message AS elder"
    )
    last_children = siblings.groupBy("parent").agg(F.max("message").alias("youngest"))
    entry_steps = siblings.join(prev_siblings, ["parent", "number"], "left").select(
        "size",
        *named(
            step="2 * message", back="coalesce(2 * elder + 1, 2 * parent)", entered="1L"
        ),
    )
    exit_steps = siblings.select("message", "size").join(
        last_children.withColumnRenamed("parent", "message"), "message", "left"
    )
    return materialize(
        entry_steps.union(
            exit_steps.selectExpr(
                "size",
                "2 * message + 1",
                "coalesce(2 * youngest + 1, 2 * message)",
                "0L",
            )
        )
    )


def _jump_pointers(tour: DataFrame) -> DataFrame:
    """Double the distance of each step's back pointer and accumulate the entry counts."""
    targets = tour.selectExpr("step AS target", "back AS beyond", "entered AS earlier")
    # Steps that reached the root get a unique, non-matching join key to avoid null-key skew.
    return tour.join(
        targets, F.expr("coalesce(back, -1 - step) = target"), "left"
    ).selectExpr(
        "size", "step", "beyond AS back", "entered + coalesce(earlier, 0) AS entered"
    )
