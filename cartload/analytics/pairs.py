"""Product co-occurrence analysis. A basket is the set of distinct products in one order.

Pair generation is quadratic in basket size, so one huge order could dominate the job. Two
optimizations handle this skew while keeping the counts exact.

Prefix filtering: a pair that must share n baskets is still found if each product is pruned from
its n - 1 largest baskets (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). Those baskets are then probed only for candidate pairs found elsewhere.

Blocking: the rest of a large basket is split into blocks, which are paired in separate tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.dedup import top_n_per_key
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize

# Maximum basket size to pair within a single row. Larger baskets are pruned and split into blocks.
BLOCK_SIZE = 500

_PAIR_COLUMNS = ["product_a", "product_b"]


def get_basket_products(items: DataFrame) -> DataFrame:
    """Return the distinct ``order_id`` and ``product_id`` pairs where neither is null."""
    return materialize(items.select("order_id", "product_id").dropna().distinct())


def collect_sorted_products() -> Column:
    """Aggregate a group's product ids into a sorted array. The caller must bound the group size."""
    return F.sort_array(F.collect_list("product_id"))


def find_product_pairs(
    items: DataFrame, min_baskets: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = get_basket_products(items)
    total_baskets = basket_items.select("order_id").distinct().count()
    product_counts = (
        basket_items.groupBy("product_id").count().where(F.col("count") >= min_baskets)
    )
    product_counts = materialize(product_counts)
    eligible = lookup(
        basket_items, product_counts.select("product_id"), "product_id", "left_semi"
    )
    pairs = pair_counts = materialize(_count_pairs(eligible, min_baskets, block_size))
    for side in "ab":
        side_counts = product_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup(
            pairs, side_counts, f"product_{side}", "inner", keys_like=pair_counts
        )
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets_both") * float(total_baskets) / expected
    return pairs.select(
        *_PAIR_COLUMNS, "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count co-occurrences as ``baskets_both``, keeping pairs with at least ``min_baskets``."""
    basket_sizes = basket_items.groupBy("order_id").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.where(F.col("size") > block_size))
    if large_baskets.isEmpty():
        return _count_cooccurrences(_generate_small_basket_pairs(basket_items)).where(
            F.col("baskets_both") >= min_baskets
        )

    small_basket_items = lookup(basket_items, large_baskets, "order_id", "left_anti")
    large_basket_items = materialize(
        lookup(basket_items, large_baskets, "order_id", "inner")
    )
    order_by = [F.desc("size"), "order_id"]
    pruned = materialize(
        top_n_per_key(
            large_basket_items, ["product_id"], order_by, min_baskets - 1, "rank"
        )
    )
    remaining = large_basket_items.join(
        pruned, basket_items.columns, "left_anti"
    ).select(basket_items.columns)
    pair_dfs = [
        _generate_small_basket_pairs(small_basket_items),
        _generate_pairs_by_block(remaining, block_size),
    ]
    candidates = materialize(_count_cooccurrences(union_by_name(pair_dfs)))
    adjusted_counts = _add_pruned_cooccurrences(
        candidates, pruned, large_basket_items, min_baskets
    )
    counts = union_by_name([candidates, adjusted_counts]).where(
        F.col("baskets_both") >= min_baskets
    )
    return counts.groupBy(_PAIR_COLUMNS).agg(
        F.max("baskets_both").alias("baskets_both")
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("order_id").agg(
        collect_sorted_products().alias("products")
    )
    exploded = baskets.select(
        "products", F.posexplode("products").alias("index", "product_a")
    )
    tail = F.slice("products", F.col("index") + 2, F.size("products"))
    return exploded.select("product_a", F.explode(tail).alias("product_b"))


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    counts = basket_items.groupBy("order_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("block")
    blocks = lookup(basket_items, counts, "order_id", "inner").groupBy(
        "order_id", "blocks", block
    )
    blocks = blocks.agg(collect_sorted_products().alias("products"))
    right_id = F.explode(F.sequence("block", F.col("blocks") - 1)).alias("partner")
    right_blocks = blocks.select("order_id", "block", "products").toDF(
        "order_id", "partner", "others"
    )
    # Spark would otherwise choose the join strategy and partitioning from the pre-explode size.
    joined = blocks.select("*", right_id).join(
        right_blocks.hint("merge"), ["order_id", "partner"]
    )
    joined = joined.repartition(
        basket_items.sparkSession.sparkContext.defaultParallelism
    )
    pairs = joined.withColumn("one", F.explode("products")).withColumn(
        "other", F.explode("others")
    )
    is_unique_pair = (F.col("block") != F.col("partner")) | (
        F.col("one") < F.col("other")
    )
    return pairs.where(is_unique_pair).select(
        F.least("one", "other").alias("product_a"),
        F.greatest("one", "other").alias("product_b"),
    )


def _add_pruned_cooccurrences(
    candidates: DataFrame,
    pruned: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return full counts for candidates that also share a basket either product was pruned from."""
    pruned_baskets = pruned.groupBy("product_id").agg(F.collect_list("order_id"))
    probes = candidates
    for column in _PAIR_COLUMNS:
        side_baskets = pruned_baskets.toDF(column, f"skipped_by_{column}")
        probes = lookup(probes, side_baskets, column, "inner", keys_like=candidates)
    pruned_order_ids = F.array_union(
        *(f"skipped_by_{column}" for column in _PAIR_COLUMNS)
    )
    probes = probes.where(
        F.col("baskets_both") + F.size(pruned_order_ids) >= min_baskets
    )
    probes = probes.withColumn("order_id", F.explode(pruned_order_ids))
    for column in _PAIR_COLUMNS:
        side_items = large_basket_items.select(
            "order_id", F.col("product_id").alias(column)
        )
        probes = probes.join(side_items, side_items.columns, "left_semi")
    return probes.groupBy(_PAIR_COLUMNS).agg(
        (F.max("baskets_both") + F.count("*")).alias("baskets_both")
    )


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("baskets_both"))
