"""Frequent itemset mining over order baskets.

Uses a level-wise Apriori search that extends only frequent itemsets (Agrawal and Srikant, 1994).
Spark's FP-growth is not used because it cannot limit the itemset size, so a few large, similar
orders would produce exponentially many itemsets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.analytics.pairs import get_basket_products, collect_sorted_products
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 200),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of up to ``max_size`` products meeting both ``min_baskets`` and ``min_share``.

    Baskets are first filtered to frequent products. The number of frequent products is at most the
    average basket size divided by ``min_share``, which bounds even the largest basket.
    """
    basket_items = get_basket_products(items)
    total_baskets = basket_items.select("order_id").distinct().count()
    is_frequent = F.col("basket_count") >= max(
        min_baskets, math.ceil(total_baskets * min_share)
    )
    singletons = basket_items.groupBy("product_id").agg(
        F.count("*").alias("basket_count")
    )
    singletons = materialize(singletons.where(is_frequent))

    frequent_items = lookup(
        basket_items, singletons.select("product_id"), "product_id", "left_semi"
    )
    baskets = frequent_items.groupBy("order_id").agg(
        collect_sorted_products().alias("tail")
    )
    # Each search branch represents `weight` baskets containing `prefix` followed by `tail`.
    branches = (
        baskets.where(F.size("tail") > 1)
        .groupBy("tail")
        .agg(F.count("*").alias("weight"))
    )
    empty_prefix = F.array().cast("array<string>")
    branches = materialize(branches).withColumn("prefix", empty_prefix)

    levels = [singletons.withColumn("prefix", empty_prefix)]
    for _ in range(max_size - 1):
        branches = materialize(_extend_prefixes(_spread(branches)))
        extended = _spread(branches).withColumn("product_id", F.explode("tail"))
        candidates = extended.groupBy("prefix", "product_id")
        support_counts = candidates.agg(F.sum("weight").alias("basket_count"))
        levels.append(materialize(support_counts.where(is_frequent)))
        branches = _prune_infrequent_tails(branches, levels[-1])

    product_ids = F.array_append("prefix", F.col("product_id"))
    return union_by_name(levels).select(
        product_ids.alias("product_ids"),
        F.size(product_ids).alias("set_size"),
        "basket_count",
        (F.col("basket_count") / total_baskets).alias("support"),
    )


def _spread(branches: DataFrame) -> DataFrame:
    """Repartition branches evenly, as Spark would size partitions by the tiny pre-explode input.

    Rows with the same prefix are co-located unless there are too many, so most aggregation happens
    before the shuffle.
    """
    spark = branches.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return branches.repartitionByRange(
        num_partitions, F.xxhash64("prefix"), F.xxhash64("tail")
    )


def _extend_prefixes(branches: DataFrame) -> DataFrame:
    """Extend each prefix with each product in its tail, then merge duplicate branches."""
    exploded = branches.select("*", F.posexplode("tail").alias("index", "product_id"))
    grouped = exploded.where(F.col("index") + 1 < F.size("tail")).groupBy(
        F.array_append("prefix", F.col("product_id")).alias("prefix"),
        F.slice("tail", F.col("index") + 2, F.size("tail")).alias("tail"),
    )
    return grouped.agg(F.sum("weight").alias("weight"))


def _prune_infrequent_tails(branches: DataFrame, frequent: DataFrame) -> DataFrame:
    extensions = frequent.groupBy("prefix").agg(
        F.collect_list("product_id").alias("followers")
    )
    joined = lookup(branches, extensions, "prefix", "inner")
    return joined.withColumn("tail", F.array_intersect("tail", "followers")).drop(
        "followers"
    )
