"""Exact set-overlap self-join: find the pairs of sets that share at least a given number of items.

Pairing all sets that contain an item is quadratic in the item's frequency: one customer who rented every film
would pair every film with every other. However, two sets that share n items still share one after each drops
its n - 1 most frequent items (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Frequent items are
therefore moved to a suffix, candidate pairs are generated from the remaining prefix, and suffix items are
counted only for candidates that can still reach n. No pair is missed and every count is exact.

Shuffle volume is dominated by the posting lists (the sets containing each item), with up to one entry per pair.
Each entry is therefore just a numeric set ID, ordered by size. Other set attributes are joined in after counting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from roomreel.operators.joins import join_skewed, disable_broadcast, union_all
from roomreel.operators.ordered import OrderedGroups
from roomreel.session import compute_partition_count
from roomreel.sources.scratch import SavedResult, materialize, save

# `monotonically_increasing_id` starts each partition's IDs at a multiple of this value.
_IDS_PER_PARTITION = 2**33
# A pair uses far less memory as a list entry than as an aggregated row, so a map task handles this many times more.
_SENT_PER_COUNTED = 8


def find_overlapping_sets(
    memberships: DataFrame,
    needed: Callable[[Column], Column],
    widespread: int = 256,
    tile: int = 1024,
) -> DataFrame:
    """Return the pairs of sets that meet the overlap threshold.

    `memberships` holds distinct (`set`, `item`) pairs and an optional item `weight`. `needed` maps a set's
    size to its minimum overlap. The result contains `set_a` < `set_b`, their sizes `size_a` and
    `size_b`, the number of `shared` items and their total `weight`.

    Items in more than `widespread` sets are eligible for the suffix, and a task pairs one item's sets in
    blocks of about `tile` by `tile`. Both parameters affect performance only.
    """
    if "weight" not in memberships.columns:
        memberships = memberships.withColumn("weight", lit(0))
    spark = memberships.sparkSession
    sets = _number_sets_by_size(memberships, needed)
    item_frequencies = memberships.groupBy("item").agg(count("*").alias("spread"))
    frequent_items = materialize(
        item_frequencies.filter(col("spread") > min(widespread, tile))
    )

    def encode_set_ids(df: DataFrame) -> DataFrame:
        return (
            join_skewed(df, sets.rows, "set")
            .drop("set", "size")
            .withColumnRenamed("number", "set")
        )

    # The exact frequency of a rare item is never used, so skip the lookup.
    rare_df = encode_set_ids(
        join_skewed(
            memberships.filter(col("item").isNotNull()),
            frequent_items,
            "item",
            "left_anti",
        )
    )
    frequent_df = materialize(
        encode_set_ids(join_skewed(memberships, frequent_items, "item"))
    )

    is_widespread = col("spread") > widespread
    by_frequency = OrderedGroups.of(
        frequent_df.filter(is_widespread), ["set"], [desc("spread"), "item"]
    )
    widespread_df = materialize(
        by_frequency.with_row_number("place").rows.withColumn(
            "aside", col("place") < col("needed")
        )
    )
    prefix_df = union_all(
        [
            rare_df.withColumn("spread", lit(0)),
            frequent_df.filter(~is_widespread),
            widespread_df.filter(~col("aside")),
        ]
    ).select("set", "item", "weight", "spread")
    posting_lists = _build_posting_lists(
        prefix_df, tile, compute_partition_count(spark, sets.measures["members"] or 0)
    )

    thresholds = (
        union_all(
            [sets.rows.select(col("number").alias("set"), "needed"), widespread_df]
        )
        .groupBy("set", "needed")
        .agg(count("item").alias("common"))
    )
    num_partitions = compute_partition_count(
        spark, max(posting_lists.measures["pairs"] or 0, sets.measures["count"])
    )
    candidates = save(
        _generate_candidate_pairs(posting_lists, thresholds, num_partitions, tile),
        count=count("*"),
    )
    pairs = (
        candidates.rows.unionByName(
            _find_shared_suffix_items(candidates.rows, widespread_df)
        )
        .repartition(
            compute_partition_count(spark, candidates.measures["count"]),
            "set_a",
            "set_b",
        )
        .groupBy("set_a", "set_b", "needed")
        .agg(F.sum("shared").alias("shared"), F.sum("weight").alias("weight"))
        .filter(col("shared") >= col("needed"))
    )
    return _with_ids_and_sizes(pairs, sets.rows)


def _number_sets_by_size(
    memberships: DataFrame, needed: Callable[[Column], Column]
) -> SavedResult:
    """Keep the sets whose `size` is at least `needed`, and assign each a unique `number` that increases with size."""
    sizes = (
        memberships.filter(col("set").isNotNull())
        .groupBy("set")
        .agg(count("*").alias("size"))
    )
    eligible_sets = sizes.withColumn("needed", needed(col("size"))).filter(
        col("size") >= col("needed")
    )
    indexed_sets = eligible_sets.orderBy("size", "set").withColumns(
        {
            "range": spark_partition_id(),
            "place": monotonically_increasing_id() % _IDS_PER_PARTITION,
        }
    )
    saved = save(
        indexed_sets,
        count=count("*"),
        members=F.sum("size"),
        range=F.max("range"),
        place=F.max("place"),
    )
    num_partitions, max_partition_rows = (
        (saved.measures[name] or 0) + 1 for name in ("range", "place")
    )
    numeric_id = col("range").cast("bigint") * max_partition_rows + col("place")
    numeric_id = numeric_id.cast(
        "int" if num_partitions * max_partition_rows <= 2**31 else "bigint"
    )
    return replace(
        saved,
        rows=saved.rows.select("set", "size", "needed", numeric_id.alias("number")),
    )


def _with_ids_and_sizes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Map numeric IDs back to the original set IDs and sizes, ordering each pair so that `set_a` < `set_b`."""
    for side in "ab":
        lookup = sets.select("number", "set", "size").toDF(
            f"number_{side}", f"set_{side}", f"size_{side}"
        )
        pairs = join_skewed(
            pairs.withColumnRenamed(f"set_{side}", f"number_{side}"),
            lookup,
            f"number_{side}",
        )
    is_in_order = col("set_a") < col("set_b")
    swaps = {"set_a": "set_b", "set_b": "set_a", "size_a": "size_b", "size_b": "size_a"}
    ordered_cols = (
        when(is_in_order, col(name)).otherwise(col(other)).alias(name)
        for name, other in swaps.items()
    )
    return pairs.select(*ordered_cols, "shared", "weight")


def _build_posting_lists(
    prefix_df: DataFrame, tile: int, num_partitions: int
) -> SavedResult:
    """Build each item's posting list as `sets`, smallest set first, and count the `pairs` the lists will generate.

    Long lists are split into chunks of `tile` entries, numbered from 1 in `part`. Unsplit lists have `part` 0.
    """
    needs_split = col("spread") > tile
    numbered = OrderedGroups.of(
        prefix_df.filter(needs_split), ["item"], ["set"]
    ).with_sum_before("part", lit(1))
    chunked = numbered.rows.withColumn("part", floor(col("part") / tile) + 1)
    length = size("sets")
    posting_lists = (
        chunked.unionByName(prefix_df.filter(~needs_split).withColumn("part", lit(0)))
        .repartition(num_partitions, "item", "part")
        .groupBy("item", "weight", "part")
        .agg(sort_array(collect_list("set")).alias("sets"))
        .filter((length > 1) | (col("part") > 0))
    )
    chunk_offset = greatest(col("part") - 1, lit(0)) * tile
    return save(
        posting_lists,
        pairs=F.sum(length * (chunk_offset + (length - 1) / 2)).cast("bigint"),
    )


def _generate_candidate_pairs(
    posting_lists: SavedResult, thresholds: DataFrame, num_partitions: int, tile: int
) -> DataFrame:
    """Return the pairs that can still reach the `needed` overlap, with their prefix overlap as `shared`.

    `thresholds` holds each `set`, its minimum overlap (`needed`) and its number of widespread items (`common`).

    Sets are hash-partitioned, with the partition ID in `lane`, and the partition count grows with the pair count.
    Each pair is generated and counted in its smaller set's partition, so a set that overlaps nearly all others
    causes no skew. A posting list is shuffled once to each partition that owns one of its sets, sliced from that set on.
    """
    spark = posting_lists.rows.sparkSession
    pair_count = posting_lists.measures["pairs"] or 0

    def get_partition_id(numeric_id: Column) -> Column:
        return pmod(xxhash64(numeric_id), lit(num_partitions)).cast("int")

    def get_thresholds(side: str) -> DataFrame:
        return thresholds.toDF(f"set_{side}", f"needed_{side}", f"common_{side}")

    # Pair each posting list with itself and with every later chunk of the same item.
    chunks = posting_lists.rows.filter(col("part") > 0)
    later_chunks = (
        chunks.filter(col("part") > 1)
        .select("item", "part", "sets")
        .toDF("item", "later_part", "later_sets")
    )
    chunk_pairs = chunks.join(disable_broadcast(later_chunks), "item").filter(
        col("part") < col("later_part")
    )
    partitioned_lists = (
        union_all([posting_lists.rows, chunk_pairs])
        .repartition(
            compute_partition_count(spark, pair_count // _SENT_PER_COUNTED),
            "item",
            "part",
            "later_part",
        )
        .withColumn("lanes", transform("sets", get_partition_id))
        .withColumn("lane", explode(array_distinct("lanes")))
        .withColumn(
            "sets",
            F.slice("sets", array_position("lanes", col("lane")).cast("int"), tile),
        )
        .filter((size("sets") > 1) | col("later_sets").isNotNull())
        .drop("item", "part", "later_part", "lanes")
        .repartitionById(num_partitions, "lane")
    )
    paired_sets = coalesce("later_sets", F.slice("sets", col("at") + 2, tile))
    # Co-partition the thresholds with their sets to prune most pairs before they are shuffled.
    partitioned_thresholds = (
        get_thresholds("a")
        .withColumn("lane", get_partition_id(col("set_a")))
        .repartitionById(num_partitions, "lane")
    )
    candidates = (
        partitioned_lists.select("*", posexplode("sets").alias("at", "set_a"))
        .filter(get_partition_id(col("set_a")) == col("lane"))
        .select("lane", "weight", "set_a", explode(paired_sets).alias("set_b"))
        .groupBy("lane", "set_a", "set_b")
        .agg(count("*").alias("shared"), F.sum("weight").alias("weight"))
        .join(partitioned_thresholds.hint("shuffle_hash"), ["lane", "set_a"])
        .filter(col("shared") + col("common_a") >= col("needed_a"))
    )
    # Both sets use the same item order, so all uncounted shared items lie in the suffix of one of them.
    # Those items are also widespread, so their number is bounded by each set's widespread item count.
    suffix_sizes = (
        least(f"common_{side}", greatest(col(f"needed_{side}") - 1, lit(0)))
        for side in "ab"
    )
    max_suffix_overlap = least(greatest(*suffix_sizes), "common_a", "common_b")
    return (
        join_skewed(candidates, get_thresholds("b"), "set_b")
        .withColumn("needed", greatest("needed_a", "needed_b"))
        .filter(col("shared") + max_suffix_overlap >= col("needed"))
        .select("set_a", "set_b", "needed", "shared", "weight")
    )


def _find_shared_suffix_items(
    candidates: DataFrame, widespread_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared item that is in the suffix of at least one of the two sets."""
    pair_cols = ["set_a", "set_b", "needed"]
    pair_sides = candidates.select(
        *pair_cols, explode(array("set_a", "set_b")).alias("set")
    )
    probes = join_skewed(
        pair_sides, widespread_df.filter("aside").select("set", "item"), "set"
    ).select(
        *pair_cols,
        "item",
        when(col("set") == col("set_a"), col("set_b"))
        .otherwise(col("set_a"))
        .alias("set"),
    )
    matches = join_skewed(
        probes, widespread_df.select("set", "item", "aside", "weight"), ["set", "item"]
    )
    # An item in both suffixes matches from both sides, so deduplicate it.
    dedup_condition = ~col("aside") | (col("set") == col("set_b"))
    return matches.filter(dedup_condition).select(
        *pair_cols, lit(1).alias("shared"), "weight"
    )
