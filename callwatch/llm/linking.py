"""From buckets of likely similar items to connected groups, without all pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwatch.llm.tables import small_or_shuffled, written


def links(
    members: DataFrame,
    about: DataFrame,
    possible: Callable[[Column, Column], Column],
    similar: Callable[[DataFrame], DataFrame],
    closer: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Similar pairs (``a``, ``b``) that connect all similar items which share a bucket.

    ``members`` has columns ``key`` and ``item``, an item at most once in a bucket. ``about``
    has a column ``about`` for every ``item``; ``possible`` tells from those of two
    items whether they can be similar, and ``similar`` returns those of its distinct pairs that are.

    First, all items of a bucket are compared with its most central one only: near
    copies of one original are mostly similar to it. Where a bucket's items are not in one
    group by then, ``closer`` puts them (``item``) into new buckets that only more similar
    items share, and returns these with what is now known about the items. There they are compared
    with the most central item again, and at last with every item of another group that
    can be similar. Pairs within one group are never compared.
    """
    buckets = _shared(members)
    found = written(similar(_possible(_with_centre(buckets), about, possible)), "links")
    rest = written(_divided(buckets, found).select("item").distinct(), "divided-items")
    if rest.isEmpty():
        return found
    members, about = closer(rest)
    buckets = _shared(members)
    compared = written(_possible(_with_centre(buckets), about, possible), "compared-pairs")
    found = written(found.union(similar(compared)), "links")
    left = written(_divided(buckets, found), "divided-buckets")
    one = left.where("root != main").select(F.col("key").alias("bucket"), F.col("item").alias("one"), F.col("root").alias("root_one"))
    other = left.select("key", F.col("item").alias("two"), F.col("root").alias("root_two"), "main")
    # Of two items outside the main group each would find the other: the smaller root looks for the larger one.
    across = one.join(_known(one.select(F.col("one").alias("item")), about, "one"), "one").join(
        other.join(_known(other.select(F.col("two").alias("item")), about, "two"), "two"),
        (F.col("bucket") == F.col("key"))
        & (F.col("root_one") != F.col("root_two"))
        & ((F.col("root_two") == F.col("main")) | (F.col("root_one") < F.col("root_two")))
        & possible(F.col("about_one"), F.col("about_two")),
    )
    pairs = across.select(F.greatest("one", "two").alias("a"), F.least("one", "two").alias("b")).distinct()
    return found.union(written(similar(pairs.join(compared, ["a", "b"], "left_anti")), "links"))


def _shared(members: DataFrame) -> DataFrame:
    """Buckets of two items or more, with the number of ``neighbours`` that an item has over all its buckets."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(members.join(sizes, "key"), "shared-buckets")
    neighbours = shared.groupBy("item").agg(F.sum("size").alias("neighbours"))
    return written(shared.select("key", "item").join(neighbours, "item"), "buckets")


def _with_centre(buckets: DataFrame) -> DataFrame:
    """Each item paired with the most central one of its bucket."""
    centres = buckets.groupBy("key").agg(F.max(F.struct("neighbours", "item"))["item"].alias("centre"))
    pairs = buckets.join(centres, "key").where("item != centre")
    return pairs.select(F.greatest("item", "centre").alias("a"), F.least("item", "centre").alias("b")).distinct()


def _known(items: DataFrame, about: DataFrame, name: str) -> DataFrame:
    """What is known about some of the items, in columns that end in ``name``."""
    wanted = small_or_shuffled(written(items.distinct(), "wanted-items"))
    return about.join(wanted, "item", "left_semi").select(F.col("item").alias(name), F.col("about").alias(f"about_{name}"))


def _possible(pairs: DataFrame, about: DataFrame, possible: Callable[[Column, Column], Column]) -> DataFrame:
    pairs = written(pairs, "pairs")
    known = pairs.join(_known(pairs.select(F.col("a").alias("item")), about, "a"), "a")
    known = known.join(_known(pairs.select(F.col("b").alias("item")), about, "b"), "b")
    return known.where(possible(F.col("about_a"), F.col("about_b"))).select("a", "b")


def _divided(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """The buckets whose items belong to several groups: ``key``, ``item``, its group's ``root`` and
    ``main``, the group of the most central item."""
    grouped = buckets.join(components(found), "item", "left").withColumn("root", F.coalesce("root", "item"))
    grouped = written(grouped, "grouped-buckets")
    mixed = grouped.groupBy("key").agg(
        F.max(F.struct("neighbours", "item", "root"))["root"].alias("main"), F.min("root").alias("least"), F.max("root").alias("most")
    )
    return grouped.join(mixed.where("least != most").select("key", "main"), "key").select("key", "item", "root", "main")


def components(edges: DataFrame) -> DataFrame:
    """The connected group of every linked item: (``item``, ``root``), root being the group's smallest item.

    Alternates two steps until nothing changes: every item ties its larger neighbours to its
    smallest one, then its smaller neighbours too. Items only meet their smallest
    neighbour, found by aggregation, so a group of any size stays spread over tasks.
    The smallest item of a group has no row.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = written(edges.select("a", "b").distinct(), "group-edges")
    before = state(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        current = written(small.union(smallest.select("a", F.col("root").alias("b"))).distinct(), "group-edges")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("item"), F.col("b").alias("root"))
