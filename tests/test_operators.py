"""Test the generic DataFrame operators, with a focus on skewed input."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    settings,
)
from tricktally.operators.blocks import split_into_even_blocks
from tricktally.operators.discoveries import with_q_value
from tricktally.operators.graph import connected_components
from tricktally.operators.lookup import (
    broadcast_limit,
    lookup,
    lookup_computed,
    measure_bytes,
)
from tricktally.operators.rates import Rate, conditional_rates
from tricktally.operators.sequences import Sequences
from tricktally.settings import STRETCH_ROWS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10485760b", 10 << 20), ("2MB", 2 << 20), ("1g", 1 << 30), ("-1", -1)],
)
def test_broadcast_limit(spark, setting, limit):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert broadcast_limit(spark) == limit


def test_table_size_is_measured_in_bytes_not_rows(spark):
    assert measure_bytes(spark.range(10).selectExpr("string(id) AS name")) < 1024
    assert (
        measure_bytes(spark.range(10).selectExpr("repeat(string(id), 200) AS name"))
        > 1024
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(("threshold", "is_salted"), [("1m", False), ("100", True)])
def test_lookup_matches_plain_join(spark, how, threshold, is_salted):
    fact_df = spark.range(0, 300, numPartitions=3).selectExpr(
        "nullif(id % 50, 7) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 10 AS value")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        joined = lookup_computed(fact_df, lookup_df, "key", how)
    assert ("_salt" in get_physical_plan(joined)) == is_salted
    assert_same_rows(joined, collect_dicts(fact_df.join(lookup_df, "key", how)))


def test_lookup_distributes_hot_key_and_preserves_rows(spark):
    fact_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 10 AS value")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1", **AQE_DISABLED_CONF}):
        joined = lookup(fact_df, lookup_df, "key")
        assert largest_task_share(fact_df.join(lookup_df, "key", "left")) > 0.5
        assert largest_task_share(joined) < 0.3
        assert_same_rows(joined, collect_dicts(fact_df.join(lookup_df, "key", "left")))


@pytest.mark.parametrize("stretch_rows", ["7", "1000000"])
@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("cut", ["numbered", "by_quantiles"])
def test_scan_is_independent_of_chunking(spark, cut, backwards, stretch_rows):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), at, rng.choice([None] * 6 + [-1, 5]))
        for at in rng.sample(range(400), 150)
    ]
    df = spark.createDataFrame(rows, "name string, at int, value int")
    with settings(spark, {STRETCH_ROWS.key: stretch_rows}):
        sequences = (
            Sequences.numbered(df, ["name"], "at")
            if cut == "numbered"
            else Sequences.by_quantiles(df, ["name"], ["at"])
        )
    assert (sequences.stretch is not None) == (stretch_rows == "7")
    rows.sort(reverse=backwards)
    expected = []
    for index, (name, at, value) in enumerate(rows):
        preceding = [
            prior_value
            for group, _, prior_value in rows[:index]
            if group == name and prior_value is not None
        ]
        expected.append(
            {
                "name": name,
                "at": at,
                "value": value,
                "total": sum(preceding),
                "last": [None, *preceding][-1],
            }
        )
    scanned = (sequences.backwards() if backwards else sequences).scan(
        df, sums={"total": "value"}, latest={"last": "value"}
    )
    assert_same_rows(scanned, expected)


def test_scan_distributes_large_group_across_tasks(spark):
    df = spark.range(20_000).selectExpr("'bot' AS name", "id * id AS at")
    with settings(spark, {STRETCH_ROWS.key: "200", **AQE_DISABLED_CONF}):
        scanned = Sequences.by_quantiles(df, ["name"], ["at"]).scan(
            df, sums={"earlier": "1"}
        )
        assert largest_task_share(scanned.filter("earlier * earlier = at")) < 0.25
        assert scanned.filter("earlier * earlier = at").count() == 20_000


@pytest.mark.parametrize("broadcast_limit", ["-1", "1k", "10m"])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, broadcast_limit
):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(300)]
    star = [("s9", f"s{n}") for n in range(9)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        components = connected_components(
            spark.createDataFrame([*chain, *star, ("", "")], "src string, dst string")
        )
    component_sizes = components.groupBy("component", "size").count().collect()
    assert sorted(map(tuple, component_sizes)) == [
        ("", 1, 1),
        ("c000", 301, 301),
        ("s0", 10, 10),
    ]


def test_q_values_are_tight_upper_bounds_on_exact_values(spark):
    p_values = spark.range(3_000).selectExpr(
        "pow(id / 3000, if(id % 10 = 0, 9, 1)) AS p_value"
    )
    rows = sorted(with_q_value(p_values).collect())
    exact_q = 1.0
    for rank, (p_value, q_value) in reversed(list(enumerate(rows, start=1))):
        exact_q = min(exact_q, p_value * len(rows) / rank)
        assert exact_q * (1 - 1e-12) <= q_value <= exact_q * 1.05


def test_conditional_rates_are_null_without_rows(spark):
    rates = [
        Rate({"name": "even"}, "id % 2 = 0", "id < 2"),
        Rate({"name": "negative"}, "id < 0", "true"),
    ]
    assert_same_rows(
        conditional_rates(spark.range(8), rates),
        [
            {"name": "even", "total": 4, "matched": 1, "rate": 25.0},
            {"name": "negative", "total": 0, "matched": 0, "rate": None},
        ],
    )


def test_groups_are_split_into_even_blocks_by_rank(spark):
    df = spark.range(100).selectExpr(
        "CASE WHEN id < 90 THEN 'hot' WHEN id = 90 THEN 'lone' END AS name", "-id AS at"
    )
    blocks_df, n_blocks = split_into_even_blocks(
        df.repartition(5), ["name"], ["at"], "greatest(n_rows div 30, 2)"
    )
    expected = [0] * 5 + [1] * 4 + [2] * 30 + [3] * 30 + [4] * 30 + [5]
    assert (
        [row.block for row in blocks_df.orderBy("name", "at").collect()],
        n_blocks,
    ) == (expected, 6)
    assert split_into_even_blocks(df.limit(0), [], ["at"], "2")[1] == 0
