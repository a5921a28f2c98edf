"""Frequent words and distinct estimates keep their stated guarantees."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import sketches
from tidepool.plans import text


def test_frequent_words_bounds(spark, sf001):
    lines = text.lines(spark, sf001, "line", where=F.col("line").isNotNull())
    exact = {r.word: r["count"] for r in text.count_words(lines).collect()}
    total = sum(exact.values())
    found = {r.word: r.est_count for r in text.frequent_words(lines).collect()}
    assert all(c >= 0.001 * total for c in (exact[w] for w in found))
    assert {w for w, c in exact.items() if c >= 0.002 * total} <= set(found)
    assert all(exact[w] <= e <= exact[w] + 0.001 * total for w, e in found.items())


def test_frequent_items_with_tiny_summaries(spark):
    # Many partitions with k=4 counters each: heavy items must still surface.
    items = ["a"] * 400 + ["b"] * 300 + [f"x{i}" for i in range(300)]
    df = spark.createDataFrame([(s,) for s in items], "w string").repartition(16)
    got = {r.item: r["count"] for r in sketches.frequent_items(df, "w", 0.25, 0.2).collect()}
    assert got == {"a": 400, "b": 300}


def test_distinct_estimate_exact_for_small_sets(spark):
    df = spark.range(0, 5000).select((F.col("id") % 50).alias("g"),
                                     (F.col("id") % 97).cast("string").alias("v"))
    got = df.groupBy("g").agg(sketches.distinct_estimate(F.col("v")).alias("e"),
                              F.countDistinct("v").alias("x")).collect()
    assert all(r.e == r.x for r in got)
