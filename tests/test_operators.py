"""Tests comparing the generic operators with brute-force results across many partitions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from duetide.operators.balancing import balance_loads
from duetide.operators.graphs import connected_components, trace_to_roots
from duetide.operators.joins import skew_safe_left_join, lookup_join, repeat_rows
from duetide.operators.running import (
    ROW_NUMBER,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from duetide.operators.similarity import find_similar_texts
from duetide.session import configured
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def chance():
    return random.Random(0)


def test_running_aggregates_match_window_functions(spark, chance):
    groups = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (chance.choice(groups), n, chance.choice([None, chance.randint(-n, n)]))
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "team string, n int, v bigint")
    aggregates = {"no": ROW_NUMBER, "sum": running_sum("v")}
    aggregates |= {"max": running_max("v"), "min": running_min("v")}
    window = Window.partitionBy("team").orderBy(desc("n"))
    window_columns = [
        f.over(window) for f in (count("*"), F.sum("v"), F.max("v"), F.min("v"))
    ]
    assert_same_rows(
        with_running_aggregates(df, ["team"], [desc("n")], aggregates),
        df.select("*", *window_columns),
    )


def test_joins_match_builtin_joins_including_null_keys(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k bigint, v string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (3, "y"), (None, "z")], "k bigint, fact string"
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_same_rows(
            lookup_join(left_df, lookup_df, ["k"], how),
            left_df.join(lookup_df, "k", how),
        )
    duplicated_df = lookup_df.union(lookup_df)
    for hot_key_threshold in (1, 1000):
        assert_same_rows(
            skew_safe_left_join(left_df, duplicated_df, "k", hot_key_threshold),
            left_df.join(duplicated_df, "k", "left"),
        )


def test_lookup_join_matches_int_and_bigint_keys(spark):
    left_df = spark.createDataFrame([(1,)], "k int")
    lookup_df = spark.createDataFrame([(1, "x"), (2**40, "y")], "k bigint, fact string")
    assert collect_sorted_rows(lookup_join(left_df, lookup_df, ["k"])) == [(1, "x")]


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    repeat_counts = [1, 9, 10, 11, 95]
    df = spark.createDataFrame([(n,) for n in repeat_counts], "n bigint")
    assert Counter(collect_sorted_rows(repeat_rows(df, col("n"), chunk=10))) == {
        (n,): n for n in repeat_counts
    }


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path = chance.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *[(299, n) for n in range(200, 299)],
        (500, 500),
    ]
    edges += [(chance.randint(300, 400), chance.randint(300, 400)) for _ in range(60)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == expected


def test_trace_to_roots_handles_long_chains_branches_missing_parents_and_cycles(spark):
    parents = {0: None} | {n: n - 1 for n in range(1, 70)} | {70: 5, 71: 5}
    parents |= {80: 999, 81: 80, 82: 81} | {90: 90, 91: 92, 92: 93, 93: 91, 94: 93}

    def trace_node(node: int) -> tuple:
        path = [node]
        while (parent := parents[path[-1]]) in parents:
            if parent in path:
                return node, "loop", None, None, None
            path.append(parent)
        return (
            node,
            "complete" if parent is None else "broken",
            path[-1],
            len(path) - 1,
            sum(path),
        )

    nodes = [(node, parent, node) for node, parent in parents.items()]
    traced_df = trace_to_roots(
        spark.createDataFrame(nodes, "node long, parent long, weight long")
    )
    assert collect_sorted_rows(traced_df) == [
        trace_node(node) for node in sorted(parents)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@pytest.fixture
def look_alikes(chance) -> list[str]:
    """Return random strings of 0-7 characters (1-4 bytes each), with and without a shared suffix."""
    stems = {
        "".join(chance.choices("aé岚🌿", k=chance.randint(0, 7))) for _ in range(160)
    }
    return sorted(stems | {f"{stem}holdings" for stem in stems})


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_find_similar_texts_is_exact_regardless_of_bucket_splitting(
    spark, look_alikes, crowd
):
    texts_df = spark.createDataFrame([(text,) for text in look_alikes], "text string")
    actual = [
        (*sorted(pair), distance)
        for *pair, distance in collect_sorted_rows(
            find_similar_texts(texts_df, None, 2, crowd)
        )
    ]
    pairs = itertools.combinations(look_alikes, 2)
    assert sorted(actual) == [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]


@pytest.mark.parametrize("edits", [1, 3])
def test_find_similar_texts_across_two_dataframes(spark, look_alikes, edits):
    sides = look_alikes[::2], look_alikes[::3]
    probe_df, target_df = (
        spark.createDataFrame([(t,) for t in side], "text string") for side in sides
    )
    pairs = itertools.product(*sides)
    expected = [
        (a, b, distance)
        for a, b in pairs
        if 0 < (distance := edit_distance(a, b)) <= edits
    ]
    assert (
        collect_sorted_rows(find_similar_texts(probe_df, target_df, edits, crowd=20))
        == expected
    )


@pytest.mark.parametrize("shard_size", [40, 10_000])
def test_balancing_moves_load_only_from_overloaded_to_underloaded_owners(
    spark, chance, shard_size
):
    owners = ["hot"] * 6 + ["a", "a", "b", "c", "d"]
    items = [
        ("t", chance.choice(owners), n, chance.randint(0, 30), n % 5 > 0, 0)
        for n in range(600)
    ]
    schema = "team string, owner string, item bigint, weight bigint, movable boolean, effort int"
    moves = collect_sorted_rows(
        balance_loads(spark.createDataFrame(items, schema), shard_size=shard_size)
    )
    new_owner_by_item = dict(moves)
    assert len(new_owner_by_item) == len(moves) and all(
        item % 5 > 0 for item in new_owner_by_item
    )

    loads_before, loads_after = Counter(), Counter()
    for _, owner, item, weight, *_ in items:
        loads_before[owner] += weight
        loads_after[new_owner_by_item.get(item, owner)] += weight
    mean = loads_before.total() / len(loads_before)
    for owner, load in loads_after.items():
        assert (
            min(loads_before[owner], mean - 1)
            <= load
            <= max(loads_before[owner], mean + 1)
        )
        assert load == pytest.approx(mean, rel=0.02)


def test_balancing_moves_heavy_item_with_small_shard_size(spark):
    items = [("t", "busy", n, 1 if n else 40, True, 0) for n in range(41)]
    schema = "team string, owner string, item bigint, weight bigint, movable boolean, effort int"
    items_df = spark.createDataFrame([*items, ("t", "idle", 99, 0, True, 0)], schema)
    assert collect_sorted_rows(balance_loads(items_df, shard_size=3)) == [(0, "idle")]
