"""Groups of similar items from buckets of candidates, without writing out all pairs of a bucket.

Items that share a bucket may be similar. Most links are found by comparing each
member with three members that lead its bucket. Only items that are then still
in different groups are compared with each other, so a bucket of thousands of
copies costs a few comparisons per copy, and no link between groups is missed.
Where many such items share a bucket, it is cut into finer ones if the caller knows how.
Those still large are dealt into blocks that are compared
whole, which takes a row per member and block and not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.scratch import written

#: Open buckets of up to this many members are compared pair by pair, larger ones in blocks.
PAIRED = 50
#: Members of a block on average; a task holds two blocks at a time.
BLOCK = 400


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b): group is the smallest node that links lead to.

    Every round gives each node the smallest label next to it and then that
    label's own label, so the number of rounds grows with the logarithm of the
    longest chain. Rounds go on until no label changes.
    """
    edges = links.where("a <> b").select("a", "b")
    edges = written(edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = written(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("group")), "labels")
    while True:
        near = (
            edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("group").alias("near"))
        )
        hooked = labels.join(near, labels.node == near.a).select(
            "node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        parents = labels.select(F.col("node").alias("parent"), F.col("group").alias("above"))
        moved = written(
            hooked.join(parents, hooked.group == parents.parent, "left")
            .select("node", "old", F.least("group", F.coalesce("above", "group")).alias("group")), "labels")
        labels = moved.select("node", "group")
        if moved.where("group <> old").isEmpty():
            return labels


def similar_groups(
    members: DataFrame,
    radius: int,
    profiled: Callable[[DataFrame], DataFrame],
    similar: Callable[[DataFrame], DataFrame],
    similar_in_blocks: Callable[[DataFrame], DataFrame],
    finer: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(labels, links) of the items in ``members`` (bucket, node, bits).

    ``bits`` is a 64-bit fingerprint; a pair that differs in more than ``radius``
    of them need not be compared. labels: (node, group) of linked nodes.

    ``profiled`` gets distinct (node) and returns (node, profile) with what the exact
    comparison needs. ``similar`` gets distinct pairs (a, b, a_profile, b_profile), a < b,
    and returns (a, b) of those that are truly similar. ``similar_in_blocks`` gets
    (bucket, i, j, part, node, bits, group, profile) and returns (a, b) of similar nodes
    with the same bucket, i and j but different groups; if i and j differ, only nodes of
    different parts need comparing. It may leave out links between nodes that others join.

    ``finer`` gets (bucket, node) of buckets with more than ``PAIRED`` members and returns them
    in smaller buckets, so that similar nodes still share one. Without it, such buckets are compared whole.
    """

    def verified(pairs: DataFrame) -> DataFrame:
        own = profiled(written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "named"))
        left = own.select(F.col("node").alias("a"), F.col("profile").alias("a_profile"))
        right = own.select(F.col("node").alias("b"), F.col("profile").alias("b_profile"))
        return similar(pairs.join(left, "a").join(right, "b").select("a", "b", "a_profile", "b_profile"))

    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= radius
    several = members.groupBy("bucket").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select("bucket")
    members = written(members.join(several, "bucket"), "members")
    one = F.struct("node", "bits")
    leaders = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(one).alias("l0"),
            F.min_by(one, F.xxhash64("node", F.lit(1))).alias("l1"),
            F.min_by(one, F.xxhash64("node", F.lit(2))).alias("l2"),
        )
    )
    shared = written(
        members.join(leaders, "bucket")
        .select("bucket", "node", "bits", "n", F.array_distinct(F.array("l0", "l1", "l2")).alias("leaders")), "shared")
    led = (
        shared.select(F.col("node").alias("x"), F.col("bits").alias("a_bits"), F.explode("leaders").alias("l"))
        .select("x", "a_bits", F.col("l.node").alias("y"), F.col("l.bits").alias("b_bits"))
        .where((F.col("x") != F.col("y")) & close)
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    led = written(led, "pairs")
    links = written(verified(led), "links")
    labels = connected_groups(links)

    grouped = shared.select("bucket", "node", "bits").join(labels, "node", "left").select(
        "bucket", "node", "bits", F.coalesce("group", "node").alias("group"))
    open_buckets = (
        shared.where("n > 2").select("bucket", "node", "n").join(labels, "node", "left")
        .groupBy("bucket").agg(F.max("n").alias("n"), F.min(F.coalesce("group", "node")).alias("lo"), F.max(F.coalesce("group", "node")).alias("hi"))
        .where("lo <> hi").select("bucket", "n")
    )
    rest = written(grouped.join(open_buckets, "bucket"), "open")
    if finer is not None:
        crowded = rest.where(F.col("n") > PAIRED)
        parts = written(finer(crowded.select("bucket", "node")).distinct().join(crowded.select("node", "bits", "group").distinct(), "node"), "parts")
        sizes = parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi").select("bucket", "n")
        rest = written(rest.where(F.col("n") <= PAIRED).unionByName(parts.join(sizes, "bucket")), "open")
    few, many = rest.where(F.col("n") <= PAIRED), rest.where(F.col("n") > PAIRED)
    left = few.select("bucket", F.col("node").alias("a"), F.col("bits").alias("a_bits"), F.col("group").alias("a_group"))
    right = few.select("bucket", F.col("node").alias("b"), F.col("bits").alias("b_bits"), F.col("group").alias("b_group"))
    across = written(
        left.join(right, (left.bucket == right.bucket) & (F.col("a") < F.col("b")) & (F.col("a_group") != F.col("b_group")) & close)
        .select("a", "b").distinct().join(led, ["a", "b"], "left_anti"), "pairs")
    more = []
    if not across.isEmpty():
        more.append(verified(across))
    if not many.isEmpty():
        blocks = F.ceil(F.col("n") / BLOCK)
        dealt = (
            many.join(profiled(written(many.select("node").distinct(), "named")), "node")
            .withColumn("part", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "bits", "group", "profile")
        )
        more.append(similar_in_blocks(dealt))
    if not more:
        return labels, links
    all_links = written(reduce(DataFrame.unionAll, more, links).distinct(), "links")
    return connected_groups(all_links), all_links
