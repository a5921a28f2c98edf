"""Bucketed prefix scans equal a plain sequential fold, whatever the bucket width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import scan


def _fold(rows, kind, inclusive=True):
    """Per-key running value in (key, seq) order, the obvious way."""
    out, acc = {}, {}
    for key, seq, value in sorted(rows, key=lambda r: (r[0], r[1])):
        before = acc.get(key)
        if kind == "sum":
            now = (before or 0) + (value or 0)
        elif kind == "max":
            now = before if value is None else (value if before is None else max(before, value))
        else:
            now = value if value is not None else before
        out[seq] = now if inclusive else before
        acc[key] = now
    return out


@pytest.mark.parametrize("kind,inclusive", [("sum", True), ("max", False), ("last", False),
                                            ("last", True), ("max", True)])
@pytest.mark.parametrize("span", [1, 3, 1000])
def test_scan_matches_fold(spark, kind, inclusive, span):
    rng = random.Random(7)
    # One hot key with most rows, some small keys, null values and gaps in seq.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", "c"]), seq,
             None if rng.random() < 0.15 else rng.randint(-5, 20))
            for seq in rng.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    got = scan.keyed_scan(df, ["k"], ["seq"], F.col("v"), kind,
                          scan.offset_bucket(F.col("seq"), span), "out", inclusive=inclusive)
    result = {r.seq: r.out for r in got.collect()}
    expected = _fold(rows, kind, inclusive)
    if kind == "sum" and not inclusive:
        expected = {k: v for k, v in expected.items()}
    assert result == expected


def test_running_count_drops_copies_in_the_same_shuffle(spark):
    rows = [("w", 1), ("w", 1), ("w", 2), ("x", 3), ("w", 5), ("w", 5), ("w", 9)]
    df = spark.createDataFrame(rows, "word string, log_offset bigint")
    got = scan.running_count(df, ["word"], ["log_offset"], "n",
                             scan.offset_bucket(F.col("log_offset"), 2),
                             distinct_on=["log_offset"])
    assert sorted((r.word, r.log_offset, r.n) for r in got.collect()) == [
        ("w", 1, 1), ("w", 2, 2), ("w", 5, 3), ("w", 9, 4), ("x", 3, 1)]


def test_hot_key_spreads_over_tasks(spark):
    # Nine in ten rows share one key; the scan's busiest task must hold far
    # less than that key's share.
    rows = spark.range(0, 20_000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), (F.col("id") % 7).cast("string")))
         .otherwise(F.lit("hot")).alias("k"),
        F.col("id").alias("seq"), F.lit(1).alias("v"))
    out = scan.running_sum(rows, ["k"], ["seq"], F.col("v"), "total",
                           scan.offset_bucket(F.col("seq"), 500))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep small shuffles split as a large job would be
    try:
        per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert max(r["count"] for r in per_task) < 0.5 * 20_000
    hot = out.where("k = 'hot'").agg(F.max("total")).first()[0]
    assert hot == 18_000
