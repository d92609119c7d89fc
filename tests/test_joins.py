"""Tests for joins and graph operations on skewed keys."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from candlemill.plans.as_of import join_as_of
from candlemill.plans.components import component_roots
from candlemill.plans.lookup import Lookup
from candlemill.plans.tiles import TILE_KEY, assign_tiles
from candlemill.schemas import LONG, TEXT, TIME, build_schema
from tests.comparing import assert_same_rows
from tests.samples import timestamp_at, make_df, collect_records

NUMBERED_SCHEMA = build_schema(sym=TEXT, n=LONG)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, at_both_scales, how):
    hot_key_rows = [("HOT", n) for n in range(200)]
    df = make_df(spark, [*hot_key_rows, ("X", 1), ("X", 1), (None, 2)], NUMBERED_SCHEMA)
    lookup_df = make_df(
        spark,
        [("HOT", "a"), ("Y", "b"), (None, "c")],
        build_schema(sym=TEXT, note=TEXT),
    )
    assert_same_rows(Lookup(lookup_df).attach(df, how), df.join(lookup_df, "sym", how))


def test_large_lookup_distributes_hot_key_across_partitions(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(spark, [("HOT", n) for n in range(1000)], NUMBERED_SCHEMA)
    joined_df = Lookup(df.select("sym").distinct()).attach(df)
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400
    )


@pytest.mark.parametrize("key", ["HOT", None])
def test_large_lookup_distributes_duplicate_rows_across_partitions(
    spark, as_if_huge, configure, key
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 1000, 1, 40).select(
        F.when(F.col("id") >= 0, key).cast(TEXT).alias("sym")
    )
    joined_df = Lookup(make_df(spark, [("HOT", 1)], NUMBERED_SCHEMA)).attach(
        df.checkpoint(), "left"
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 400


def test_each_pair_is_assigned_to_exactly_one_tile_of_bounded_size(spark):
    df = make_df(
        spark,
        [("BIG", n) for n in range(60)] + [("SMALL", 1), ("SMALL", 2)],
        NUMBERED_SCHEMA,
    )
    left_df, right_df = assign_tiles(df, df, "sym", "n", block_rows=10)
    pairs_df = left_df.join(right_df.withColumnRenamed("n", "m"), ["sym", *TILE_KEY])
    actual = sorted((row.n, row.m) for row in pairs_df.where("sym = 'BIG'").collect())
    assert actual == list(product(range(60), repeat=2))
    assert (
        pairs_df.groupBy("sym", *TILE_KEY).count().agg(F.max("count")).first()[0] < 400
    )


def test_as_of_join_matches_latest_fact_at_or_before_each_event(spark, at_both_scales):
    rng = random.Random(1)
    times = [n * 611 + offset for n in range(60) for offset in (0, 0.5, 3, 9.999, 10)]
    facts = [
        ("A", timestamp_at(time), n)
        for n, time in enumerate(times)
        if n and rng.random() < 0.4
    ]
    events = [
        (rng.choice("AAAB"), timestamp_at(rng.choice(times)), n) for n in range(400)
    ]
    events += [("A", timestamp_at(0), -1)] + [
        ("A", facts[5][1], n) for n in range(400, 600)
    ]
    joined_df = join_as_of(
        make_df(spark, events, build_schema(sym=TEXT, ts=TIME, n=LONG)),
        make_df(spark, facts, build_schema(sym=TEXT, ts=TIME, value=LONG)),
        "ts",
    )
    assert [
        (row["n"], row["value"]) for row in collect_records(joined_df, "n")
    ] == sorted(
        (
            n,
            max(
                (
                    v
                    for fact_sym, fact_ts, v in facts
                    if fact_sym == sym and fact_ts <= ts
                ),
                default=None,
            ),
        )
        for sym, ts, n in events
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = list(zip(chain, chain[1:])) + [(150, n) for n in range(100, 140)]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    roots_df = component_roots(make_df(spark, edges, build_schema(a=LONG, b=LONG)))
    expected = {
        node: node // 100 * 100 for edge in edges for node in edge if node % 100
    }
    assert sorted(roots_df.collect()) == sorted(expected.items())
