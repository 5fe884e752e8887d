"""Tests that skew-handling operators distribute hot keys across tasks without changing results."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from medlattice.analysis.repurposing import candidate_names
from medlattice.operators.joins import fanout_join, fits_broadcast, skew_join
from medlattice.operators.ranking import number_rows, top_k_per_group
from medlattice.operators.sets import (
    find_overlapping_sets,
    shared_members,
    find_similar_sets,
)
from tests.samples import get_executed_plan, create_df, sort_rows, collect_sorted_rows

SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_df(spark, num_rows, value_column, hot_share=3):
    """Create a DataFrame where one in ``hot_share`` rows has key 0 and all other keys are unique."""
    key = F.when(F.col("id") % hot_share == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.col("id").alias(value_column)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(
    spark, no_broadcast, settings, how
):
    facts_df = create_skewed_df(spark, 20_000, "fact", hot_share=1).union(
        create_skewed_df(spark, 300, "fact")
    )
    lookup_df = (
        create_skewed_df(spark, 100, "value")
        .groupBy("key")
        .agg(F.min("value").alias("value"))
    )
    with settings(SKEW_JOIN_CONFIG):
        baseline_df = facts_df.join(lookup_df, "key", how).distinct()
        skew_join_df = skew_join(facts_df, lookup_df, "key", how).distinct()
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_fanout_join_distributes_hot_key_across_partitions(
    spark, settings, broadcast_limit
):
    left_df = create_skewed_df(spark, 900, "a").distinct()
    right_df = create_skewed_df(spark, 600, "b")
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined_df = fanout_join(left_df, right_df, "key", tile_rows=20)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "key")
        )


def test_candidate_shuffle_count_is_bounded_without_broadcast(
    graph, no_broadcast, written
):
    names_df = candidate_names(graph)
    plans = "".join(get_executed_plan(df.select("*")) for df in [*written, names_df])
    assert len(re.findall(r"\bExchange", plans)) <= 21
    assert "_grid_row" not in get_executed_plan(names_df)


def test_skew_join_prefilters_large_table_before_shuffle(spark, settings):
    small_df = create_skewed_df(spark, 5, "asked")
    large_df = create_skewed_df(spark, 10_000, "value").groupBy("key").count()
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = skew_join(small_df, large_df, "key", "left")
        assert "LeftSemi" in get_executed_plan(joined_df).partition("partial_count")[2]
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            small_df.join(large_df, "key", "left")
        )


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        create_skewed_df(spark, 30, "value"), ["key"], [F.desc("value")], 2
    )
    assert "Partial" in get_executed_plan(top_df).partition("Exchange")[2]
    assert collect_sorted_rows(top_df.filter("key = 0")) == [(0, 24, 2), (0, 27, 1)]


def test_number_rows_handles_groups_exceeding_window_size(spark):
    df = create_skewed_df(spark, 900, "value")
    numbered_df = number_rows(df, ["key"], ["value"], "number", window_rows=10)
    expected = sort_rows((n, n, 1) if n % 3 else (0, n, n // 3 + 1) for n in range(900))
    assert collect_sorted_rows(numbered_df) == expected
    globally_numbered_df = number_rows(df, [], [F.desc("value")], "number").drop("key")
    assert collect_sorted_rows(globally_numbered_df) == [
        (n, 900 - n) for n in range(900)
    ]


def generate_random_sets(seed):
    """Generate sets of varied sizes over a small domain with two hot members, plus one superset."""
    rng = random.Random(seed)
    sets = {n: set(rng.sample(range(2, 16), rng.randint(1, 8))) for n in range(60)}
    hot_members = {n: {member for member in (0, 1) if rng.random() < 0.7} for n in sets}
    return {n: sets[n] | hot_members[n] for n in sets} | {60: set(range(40))}


def create_membership_df(spark, sets, key_column):
    rows = [(key, member) for key, members in sets.items() for member in members]
    return create_df(spark, rows, f"{key_column} int, member int")


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(3, 0.5), (3, 0.25), (1, 0.6)]
)
def test_similar_sets_match_brute_force(
    spark, no_broadcast, min_shared, min_similarity
):
    sets = generate_random_sets(min_similarity)
    all_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    )
    expected = [
        row for row in all_pairs if row[2] >= min_shared and row[3] >= min_similarity
    ]
    result_df = find_similar_sets(
        create_membership_df(spark, sets, "owner"), min_shared, min_similarity
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize(("min_shared", "min_share"), [(2, 0.0), (3, 0.5)])
def test_overlapping_sets_match_brute_force(spark, min_shared, min_share):
    left = generate_random_sets(1)
    right = generate_random_sets(2)
    expected = [
        (a, b, len(left[a] & right[b]), len(left[a]), len(right[b]))
        for a, b in itertools.product(left, right)
        if len(left[a] & right[b]) >= max(min_shared, min_share * len(left[a]))
    ]
    membership_dfs = create_membership_df(spark, left, "a"), create_membership_df(
        spark, right, "b"
    )
    result_df = find_overlapping_sets(*membership_dfs, min_shared, min_share)
    assert collect_sorted_rows(result_df) == expected


def test_shared_members_of_given_pairs(spark):
    left = generate_random_sets(3)
    right = generate_random_sets(4)
    pairs = [(60, 1), (2, 60), (60, 60), (5, 6), (7, 99)]
    result_df = shared_members(
        create_df(spark, pairs, "a int, b int"),
        create_membership_df(spark, left, "a"),
        create_membership_df(spark, right, "b"),
        ["member"],
    )
    expected = sort_rows(
        (a, b, m) for a, b in pairs for m in left[a] & right.get(b, set())
    )
    assert collect_sorted_rows(result_df) == expected
