"""Code paths for large, skewed inputs match brute-force results and distribute hot keys."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartload.analytics import itemsets, tastes
from cartload.analytics.itemsets import find_frequent_itemsets
from cartload.analytics.pairs import find_product_pairs
from cartload.operators.components import connected_components
from cartload.operators.dedup import deduplicate, keep_latest
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_previous, with_rank
from cartload.runtime.frames import literal_frame
from cartload.runtime.sizing import fits_broadcast, fits_one_task
from cartload.session import temporary_settings
from cartload.sources.csv_files import read_rows
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table
from tests.comparison import assert_rows
from tests.helpers import get_query_plan, write_files


def rows_per_task(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def facts(spark):
    """Skewed fact rows: one third have key 0 and another third have a null key."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    return spark.range(9000, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, facts, as_if_large, how):
    dim_df = spark.range(0, 9000, 2).select(
        F.col("id").cast("int").alias("key"), F.lit("x")
    )
    expected = facts.join(dim_df, "key", how).collect()
    assert_rows(
        lookup(facts, dim_df, "key", how).select(expected[0].__fields__), expected
    )


def test_lookup_distributes_hot_and_null_keys_across_tasks(facts, as_if_large):
    sizes = rows_per_task(
        lookup(facts, facts.groupBy("key").agg(F.max("id")), "key").cache()
    )
    assert sum(sizes) == 9000 and max(sizes) < 9000 / 4


def test_file_rows_do_not_inherit_listing_size_estimate(spark, tmp_path):
    listing = ObjectStore(spark, write_files(tmp_path, {"a.csv": "a\n1\n"})).list()
    assert fits_one_task(listing.objects) and fits_broadcast(listing.objects)
    df = read_rows(listing, ["a"])
    assert not fits_one_task(df) and not fits_broadcast(df)


def test_hot_partition_is_written_by_multiple_tasks(
    spark, facts, tmp_path, as_if_large
):
    table = Table(spark, str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        table.overwrite(facts.withColumn("key", F.sign("key").cast("int")), "key")
    assert len(table.read(partitions={"0"}).inputFiles()) >= 4


def test_deduplication_reduces_rows_before_shuffle(facts):
    assert "row_number(), 1, Partial" in get_query_plan(
        keep_latest(facts, ["key"], ["id"])
    )
    assert "partial_min_by" in get_query_plan(deduplicate(facts, ["key"]))


def test_previous_row_and_rank_are_correct_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = sorted((rng.choice("aaaaabcd"), rng.randrange(3), n) for n in range(400))
    df = literal_frame(
        spark, rng.sample(rows, len(rows)), "user string, time int, id int"
    )
    expected = [
        (row[2], prev_row[2] if prev_row[0] == row[0] else None)
        for prev_row, row in zip([(None,), *rows], rows)
    ]
    assert_rows(
        with_previous(df, "user", ["time", "id"]).select("id", "previous.id"), expected
    )
    ranked_df = with_rank(df, df.columns, "rank")
    assert_rows(ranked_df, [(*row, rank) for rank, row in enumerate(rows, 1)])


@pytest.mark.parametrize("edges_per_task", [200, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(500)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    expected = {}
    for src, dst in edges:
        if src != dst:
            merged = expected.get(src, {src}) | expected.get(dst, {dst})
            expected |= dict.fromkeys(merged, merged)
    edges_df = literal_frame(
        spark, [*edges, (5000, 5000), (5001, None)], "x int, y int"
    )
    actual = defaultdict(set)
    for node, component in connected_components(edges_df, edges_per_task).collect():
        actual[component].add(node)
    assert all(members == expected[component] for component, members in actual.items())
    assert sum(map(len, actual.values())) == len(expected)


@pytest.fixture(scope="module")
def baskets() -> dict[str, set[str]]:
    rng = random.Random(3)
    products = [f"p{i}" for i in range(24)]
    sizes = [24, 20, 15, 12, 9, 9] + [rng.randrange(1, 7) for _ in range(60)]
    return {
        f"order{n}": set(rng.sample(products, size)) for n, size in enumerate(sizes)
    }


def make_order_items(spark, baskets):
    rows = [
        (order, product) for order, products in baskets.items() for product in products
    ]
    rows += [*rows[:30], (None, "p1"), ("order1", None), ("no products", None)]
    return literal_frame(spark, rows, "order_id string, product_id string")


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        s for basket in baskets.values() for s in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 500), (3, 4), (5, 1), (1, 8)]
)
def test_product_pairs_are_exact_for_any_block_size(
    spark, baskets, min_baskets, block_size
):
    support = {
        product: count for (product,), count in count_itemsets(baskets, 1).items()
    }
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in count_itemsets(baskets, 2).items()
        if count >= min_baskets
    ]
    assert_rows(
        find_product_pairs(make_order_items(spark, baskets), min_baskets, block_size),
        expected,
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    # Enumerating all pairs of this basket's 100,000 products would produce five billion rows.
    products_df = spark.range(100_000).withColumn(
        "product_id", F.col("id").cast("string")
    )
    pair_id = F.floor(F.col("id") / 2).cast("string")
    order_ids = F.array(
        F.lit("huge"), F.concat(pair_id, F.lit("a")), F.concat(pair_id, F.lit("b"))
    )
    pairs_df = find_product_pairs(
        products_df.withColumn("order_id", F.explode(order_ids))
    )
    assert_rows(pairs_df.groupBy("baskets_both").count(), [(3, 50_000)])


def test_frequent_itemsets_of_every_size(spark, baskets):
    expected = [
        (list(products), size, count, count / len(baskets))
        for size in range(1, 5)
        for products, count in count_itemsets(baskets, size).items()
        if count >= 4
    ]
    assert any(size == 4 for _, size, _, _ in expected)
    actual_df = find_frequent_itemsets(
        make_order_items(spark, baskets), 2, min_share=Fraction(4, len(baskets))
    )
    assert_rows(actual_df, expected)


def test_large_basket_expansion_is_balanced_across_tasks(spark, monkeypatch):
    workloads, original_spread = [], itemsets._spread

    def spread_spy(df):
        sizes_df = (
            original_spread(df)
            .groupBy(F.spark_partition_id())
            .agg(F.sum(F.size("tail")))
        )
        workloads.append([product_count for _, product_count in sizes_df.collect()])
        return original_spread(df)

    monkeypatch.setattr(itemsets, "_spread", spread_spy)
    rng = random.Random(4)
    baskets = {str(n): set(map(str, rng.sample(range(30), 20))) for n in range(40)}
    find_frequent_itemsets(make_order_items(spark, baskets), max_size=3)
    assert workloads and all(max(sizes) < 2 * sum(sizes) / 8 for sizes in workloads)


def test_hot_users_and_products_are_split_for_matrix_factorisation(spark, monkeypatch):
    monkeypatch.setattr(tastes, "PURCHASES_PER_PART", 100)
    rows = [("guest", f"p{n}") for n in range(1000)] + [
        (f"u{n}", "best") for n in range(1000)
    ]
    ratings_df = tastes._build_ratings(
        literal_frame(spark, rows, "user_id string, product_id string")
    )
    users, items, _ = zip(*ratings_df.collect())
    assert len(users) == 2000 and max((Counter(users) + Counter(items)).values()) < 150
