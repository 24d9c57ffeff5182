"""Test the distributed operators against window functions and brute-force baselines."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.operators import selection
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.complement import find_missing_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.conflicts import (
    insert_ignore,
    last_per_key,
    prune_by_id_ranges,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.ordered import (
    ntile_from_rank,
    with_preceding_aggregates,
    with_rank,
)


@pytest.fixture
def frame(shuffling_spark):
    def create_df(rows, *columns):
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
        return shuffling_spark.createDataFrame(table)

    return create_df


@pytest.mark.parametrize("size", [1, 7, 10, 11, 95])
def test_rank_and_ntile_match_global_window(shuffling_spark, size):
    df = shuffling_spark.range(size).withColumn("value", F.col("id") % 4)
    order_by = [F.desc("value"), "id"]
    global_window = Window.orderBy(*order_by)
    expected = df.select(
        "id",
        F.row_number().over(global_window),
        F.lit(size),
        F.ntile(10).over(global_window),
    )
    actual = with_rank(df, order_by).select("id", "rank", "ranked", ntile_from_rank(10))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("by", [["group"], []])
def test_preceding_aggregates_span_partitions_of_skewed_group(frame, by):
    rng = random.Random(3)
    df = frame(
        [
            (
                rng.choice([None, 1, 5, 5, 5, 5, 5, 5, 9]),
                step,
                step if step % 170 == 0 else None,
            )
            for step in range(600)
        ],
        *("group", "step", "rare"),
    )
    window = (
        Window.partitionBy(*by)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "*", F.zeroifnull(F.sum("step").over(window)), F.last("rare", True).over(window)
    )
    actual = with_preceding_aggregates(
        df, by, ["step"], sums={"total": F.col("step")}, latest={"seen": F.col("rare")}
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_as_of_join_matches_latest_change_at_or_before_each_row(frame):
    changes = frame(
        [(1, 10, 1, "a"), (1, 20, 3, "c"), (1, 20, 2, "b")], "key", "at", "n", "state"
    )
    events = frame(
        [(1, 1, 9), (2, 1, 10), (3, 1, 19), (4, 1, 20), (5, 2, 99)], "id", "key", "time"
    )
    joined = as_of_join(events, changes, "key", ("time", "id"), ("at", "n"), ["state"])
    assert collect_sorted_rows(joined, "id", "state") == [
        (1, None),
        (2, "a"),
        (3, "a"),
        (4, "c"),
        (5, None),
    ]


def test_surrogate_keys_are_unique_and_above_existing_keys(shuffling_spark):
    keyed = with_surrogate_keys(
        shuffling_spark.range(100).repartition(5), "key", ["id"], above=41
    )
    keys = [key for (key,) in collect_sorted_rows(keyed, "key")]
    assert len(set(keys)) == 100
    assert min(keys) > 41


def test_insert_ignore_skips_existing_keys_and_later_duplicates(frame):
    batch = frame(
        [(1, 1, "taken"), (2, 3, "a later"), (2, 2, "first")], "key", "n", "label"
    )
    assert collect_sorted_rows(
        insert_ignore(batch, frame([(1,)], "key"), ["key"], ["n"])
    ) == [(2, 2, "first")]
    assert collect_sorted_rows(last_per_key(batch, ["key"], ["n"]), "label") == [
        ("a later",),
        ("taken",),
    ]


@pytest.mark.parametrize("partners_per_block", [2, 100])
def test_missing_pairs_are_complement_of_observed_pairs(frame, partners_per_block):
    observed_pairs = [
        (1, 1),
        (1, 1),
        (2, 99),
        (99, 2),
        *[(3, partner) for partner in range(7)],
    ]
    missing = find_missing_pairs(
        frame([(row,) for row in range(5)], "row"),
        "row",
        frame([(partner,) for partner in range(7)], "partner"),
        "partner",
        frame(observed_pairs, "row", "partner"),
        partners_per_block,
    )
    all_pairs = set(product(range(5), range(7)))
    assert collect_sorted_rows(missing, "row", "partner") == sorted(
        all_pairs - set(observed_pairs)
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(5).sample(range(300), 300)
    star_edges = [(1000, node) for node in range(1001, 1200)]
    edges = [*pairwise(chain_nodes), *star_edges, (-1, -2), (-2, -3), (-3, -1)]
    labelled = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members = labelled.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members, "nodes") == [
        ([-3, -2, -1],),
        (list(range(300)),),
        (list(range(1000, 1200)),),
    ]


def generate_baskets() -> list[list[int]]:
    rng = random.Random(7)
    sizes = [1, 2, 2, 3, 3, 4, 9]
    random_baskets = [
        sorted(rng.sample(range(14), rng.choice(sizes))) for _ in range(60)
    ]
    return [
        *random_baskets,
        [77],
        [5, 30],
        *[list(range(10, 18))] * 3,
        list(range(16, 40)),
    ]


def baskets_to_order_lines(frame, baskets):
    lines = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(lines, "order_id", "product_id")


def test_finds_frequent_itemsets_of_every_size(frame):
    baskets = [*generate_baskets()[:60], *[[1, 3, 5, 7, 20]] * 3]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    actual = find_frequent_itemsets(baskets_to_order_lines(frame, baskets), 3).select(
        F.sort_array("products"), "baskets"
    )
    assert collect_sorted_rows(actual) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


@pytest.mark.parametrize("value", ["id % 7", "1000000 + id % 50 / 100", "0"])
def test_first_ntile_is_exact_for_ties_and_close_values(spark, monkeypatch, value):
    monkeypatch.setattr(selection, "TOP_K", 2)
    df = spark.range(995).selectExpr(
        f"cast({value} AS decimal(20, 2)) AS value", "9000000000000000000L - id AS id"
    )
    order_by = [-F.col("value"), F.col("id")]
    assert collect_sorted_rows(
        selection.select_first_ntile(df, order_by, 10)
    ) == collect_sorted_rows(df.orderBy(order_by).limit(100))


def test_late_arriving_ids_do_not_widen_scan_range(spark):
    batch = spark.range(900_000, 900_100).union(
        spark.sql("VALUES (7L), (400000L), (NULL)")
    )
    assert prune_by_id_ranges(spark.range(1_000_000), batch, "id").count() == 102
    assert prune_by_id_ranges(spark.range(10), batch.limit(0), "id").isEmpty()
