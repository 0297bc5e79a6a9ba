"""Tests for the distributed operators, using inputs that exercise their large-data code paths."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomtide.operators import fixed_effects, least_squares
from bloomtide.operators.components import connected_components
from bloomtide.operators.correlation import find_correlated_pairs
from bloomtide.operators.huber import fit_huber_lines
from bloomtide.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    HotKeys,
    join_lookup,
    checkpoint_and_measure,
)
from bloomtide.operators.order_statistics import (
    lower_middle,
    order_statistics,
    upper_middle,
)
from bloomtide.operators.rows import create_literal_df
from bloomtide.operators.smoothing import holt_smoothing
from bloomtide.session import scoped_settings
from tests.support import assert_rows, physical_plan

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_over_broadcast_limit_is_salted_and_returns_same_rows(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 40)
    df = spark.range(600).withColumn("key", key)
    lookup = checkpoint_and_measure(
        spark.range(30).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), 100).alias("text")
        )
    )
    assert (lookup.count, lookup.size_bytes > 3000) == (30, True)
    for limit in (lookup.size_bytes, lookup.size_bytes - 1):
        with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            joined_df = join_lookup(df, lookup, ["key"], how)
            assert ("Broadcast" in physical_plan(joined_df)) == (
                limit == lookup.size_bytes
            )
            assert_rows(joined_df, df.join(lookup.rows, "key", how))


@pytest.mark.parametrize(("partitions", "columns"), [(24, ["key"]), (1, ["key", "id"])])
def test_salting_distributes_hot_key_with_identical_rows_or_single_partition(
    spark, partitions, columns
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 30_000, 1, partitions).withColumn("key", key).select(columns)
    lookup_df = spark.range(30_000).withColumnRenamed("id", "key")
    large_join_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, large_join_conf):
        by_partition = (
            join_lookup(df, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .groupBy("task")
        )
        hot_key_counts = [
            count
            for _, count in by_partition.agg(F.count_if(F.col("key") == 0)).collect()
        ]
    assert max(hot_key_counts) <= sum(hot_key_counts) * 0.6 == 6000


def test_chained_joins_detect_all_hot_keys_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(100)
        .mapInArrow(count_rows_read, "id long")
        .selectExpr("id % 2 AS a", "id % 3 AS b", "id AS c")
    )
    hot_keys = HotKeys(df, ["a"], ["b"], ["c"])
    joined_df = df
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        for key in "abc":
            joined_df = join_lookup(
                joined_df, spark.range(100).toDF(key), [key], hot_keys=hot_keys
            )
    assert rows_read.value == joined_df.count() == 100


@pytest.mark.parametrize("max_range_rows", [1, 1_000_000])
def test_order_statistics_are_exact_for_skewed_distributions(spark, max_range_rows):
    rng = Random(0)
    groups = {
        "single": [5.0],
        "equal": [3.0] * 50,
        "two clumps": [1.0] * 20 + [1e12] * 20,
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(500)] + [1000.5],
        "signed": [rng.uniform(-1, 1) ** 5 for _ in range(300)] + [0.0] * 3,
    }
    df = create_literal_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "key string, value double",
    )
    positions = {
        "lower": lower_middle,
        "upper": upper_middle,
        "largest": lambda count: count,
    }
    result_df = order_statistics(
        df.repartition(5), ["key"], "value", positions, max_range_rows
    )
    sorted_groups = {key: sorted(values) for key, values in groups.items()}
    assert_rows(
        result_df,
        [
            (key, v[(len(v) - 1) // 2], v[len(v) // 2], v[-1])
            for key, v in sorted_groups.items()
        ],
    )


def test_least_squares_returns_null_without_unique_solution(spark):
    second_feature = {
        "sound": lambda a: a * a,
        "constant": lambda a: 0.1,
        "collinear": lambda a: 0.3 * a + 7,
    }
    points = [
        (key, a, b(a), 1 + 2 * a - 3 * b(a))
        for key, b in second_feature.items()
        for a in range(-20, 40)
    ]
    groups = create_literal_df(
        spark, points, "key string, a double, b double, y double"
    ).groupBy("key")
    fits = dict(
        groups.agg(least_squares.fit([F.col("a"), F.col("b")], F.col("y"))).collect()
    )
    assert fits == {
        "sound": pytest.approx([1, 2, -3]),
        "constant": None,
        "collinear": None,
    }


def test_huber_fit_converges_when_most_points_are_outliers(spark):
    rng = Random(0)
    groups = {
        "exact": [(x, 1 + 0.1 * x) for x in range(30)],
        "wild": [(x, 0.1 * x + rng.gauss(0, 6)) for x in range(41)],
        "two bands": [(x % 2, 5 * (x % 4 > 1) + rng.random() / 10) for x in range(40)],
        "lever": [(0, rng.random()) for _ in range(39)] + [(30, 20)],
    }
    for n in range(300):
        distinct_points = [
            (rng.gauss(12, 0.3 if n % 4 else 10), rng.gauss(9, 2))
            for _ in range(3 + n % 5)
        ]
        groups[f"copies {n}"] = distinct_points * 10
    rows = [(key, *point) for key, points in groups.items() for point in points] + [
        ("one x", 1, 2)
    ] * 40
    fits = fit_huber_lines(
        create_literal_df(spark, rows, "key string, x double, y double"), ["key"], 0.5
    ).collect()
    assert {fit.key for fit in fits} == set(groups)
    for fit in fits:
        x, y = np.array(groups[fit.key]).T
        clipped_residuals = np.clip(y - fit.intercept - fit.slope * x, -0.5, 0.5)
        assert (clipped_residuals.sum(), clipped_residuals @ x) == pytest.approx(
            (0, 0), abs=1e-6
        )


def test_period_effects_are_none_when_disconnected_from_first_period(spark):
    effects = [0.0, 0.5, -0.25, 1.0, 2.0, 3.0]
    periods_by_unit = [(0, 1), (0, 1, 1), (1, 2), (3, 4), (5,), (2,)] * 20
    rows = [
        (unit, period, unit + effects[period])
        for unit, periods in enumerate(periods_by_unit)
        for period in periods
    ]
    with scoped_settings(spark, SMALL_ARROW_BATCH_CONF):
        df = create_literal_df(spark, rows, "unit int, period int, value double")
        estimates = fixed_effects.fit_period_effects(df, ["unit"], range(6))
    assert estimates == pytest.approx([*effects[:3], None, None, None])
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert fixed_effects.fit_period_effects(
            df, ["unit"], range(6)
        ) == pytest.approx(estimates)


def test_period_effects_are_recovered_for_thousands_of_chained_periods(spark):
    effects = [period % 7 / 10 for period in range(4500)]
    rows = [
        (unit, period, unit % 5 + effects[period])
        for unit in range(4499)
        for period in (unit, unit + 1)
    ]
    df = create_literal_df(spark, rows, "unit int, period int, value double")
    assert fixed_effects.fit_period_effects(df, ["unit"], range(4500)) == pytest.approx(
        effects, abs=1e-8
    )


def test_smoothing_does_not_depend_on_batch_boundaries(spark):
    rng = Random(0)
    start = date(2024, 1, 1)
    rows = [
        (key, start + timedelta(days=n), rng.random())
        for key in range(30)
        for n in range(key)
    ]
    daily_df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "key int, day date, value double"
    )
    expected = holt_smoothing(daily_df, ["key"], "day", "value", 0.3, 0.1).collect()
    with scoped_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_rows(
            holt_smoothing(daily_df, ["key"], "day", "value", 0.3, 0.1), expected
        )


@pytest.mark.parametrize("series_per_block", [2, 1000])
def test_correlated_pairs_are_found_exactly_once_across_blocks(spark, series_per_block):
    rng = Random(0)
    series = {
        f"s{n:02}": {
            t: 1e6 + np.sin(t + n % 4) + rng.gauss(0, 0.3)
            for t in range(16)
            if rng.random() < 0.85
        }
        for n in range(20)
    }
    series |= {
        name: dict.fromkeys(range(16), 0.1) | {20 + n: 9.0}
        for n, name in enumerate(["flat", "level"])
    }
    expected = []
    for first, second in combinations(sorted(series), 2):
        x, y = np.array(
            [
                (series[first][t], series[second][t])
                for t in series[first].keys() & series[second]
            ]
        ).T
        if len(x) >= 12 and np.ptp(x) and np.ptp(y) and np.corrcoef(x, y)[0, 1] >= 0.8:
            expected.append((first, second))
    rows = [
        (name, t, value)
        for name, values in series.items()
        for t, value in values.items()
    ]
    df = create_literal_df(spark, rows, "name string, period int, value double")
    pairs = find_correlated_pairs(df, len(series), 0.8, 12, series_per_block).collect()
    assert len(expected) > 5
    assert_rows(map(sorted, pairs), expected)


def test_connected_components_handles_long_chains_across_partitions(spark):
    rng = Random(0)
    nodes = rng.sample(range(400), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    edges_df = create_literal_df(
        spark, rng.sample(edges, len(edges)), "source int, target int"
    ).repartition(8)
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(connected_components(edges_df, edges_per_task=50), expected)
