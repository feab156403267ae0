"""Size-checked, skew-aware join against a plain join on the same rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from immostat.operators.joins import skew_safe_join


def _frames(spark):
    # Rows made up for the test: key 1 is hot (many facts), key 2 has two
    # dimension rows, key 9 has no dimension row, and one fact key is NULL.
    facts = spark.createDataFrame(
        [(1, i) for i in range(30)] + [(2, 100), (2, 101), (9, 102), (None, 103)],
        "k bigint, v bigint",
    )
    dim = spark.createDataFrame(
        [(1, "one"), (2, "two"), (2, "deux"), (3, "three")],
        "dk bigint, name string",
    )
    return facts, dim


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_rows", [100, 0], ids=["broadcast", "shuffle"])
def test_skew_safe_join_matches_plain_join(spark, how, max_rows):
    facts, dim = _frames(spark)
    got = skew_safe_join(facts, dim, "k", "dk", how, max_broadcast_rows=max_rows)
    want = facts.join(dim, facts["k"] == dim["dk"], how)
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_large_dimension_needs_no_sorted_facts(spark):
    """A code with very many facts would have to be sorted by one task."""
    plan = skew_safe_join(*_frames(spark), "k", "dk", max_broadcast_rows=0)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_heavy_key_is_dealt_to_several_tasks(spark, how):
    facts, dim = _frames(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = skew_safe_join(facts, dim, "k", "dk", how, max_broadcast_rows=0, heavy_rows=5)
        assert got.where("k = 1").select(F.spark_partition_id()).distinct().count() > 1
        want = facts.join(dim, facts["k"] == dim["dk"], how)
        assert got.columns == want.columns
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_dealing_holds_no_rows_in_memory(spark):
    """With more partitions, a task that deals rows keeps all of them in memory first."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        plan = skew_safe_join(*_frames(spark), "k", "dk", max_broadcast_rows=0, heavy_rows=5)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == ["200", "200"]
