"""Bounded-memory summaries: frequent items and distinct counts.

``frequent_items`` finds every item above a frequency threshold with a
mergeable Misra-Gries summary of ``k`` counters per task (memory bounded by
``k``, not by the number of distinct items), merges the task summaries,
and then counts the surviving candidates exactly in a second pass.  The
candidate list has at most ``k`` entries, so it is broadcast with a proven
size bound.

``distinct_sketch`` estimates distinct counts with HyperLogLog sketches,
which merge across tasks and windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction of exact/merged counts to at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def frequent_items(items: DataFrame, column: str, support: float,
                   error: float) -> DataFrame:
    """Items with count ≥ ``support``·N, with their exact counts.

    Returns columns ``item``, ``count`` and ``total`` (N).  Every item with
    count ≥ ``support``·N is returned and none below ``error``·N (the cut
    is placed halfway between).  ``k = ceil(1/error)`` counters per task
    guarantee every item above ``error``·N survives as a candidate.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1.0 / error)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = _prune(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": summary.index.astype(object),
                            "weight": summary.values.astype("int64")})

    summaries = items.select(column).mapInPandas(summarise, "item string, weight bigint")
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("weight"))
    # Keeping the k largest merged counters is the Misra-Gries merge; every
    # item above error·N still has a positive counter among them.
    candidates = (merged.orderBy(F.desc("weight"), F.asc("item")).limit(k)
                        .select("item", F.lit(True).alias("_candidate")))
    # One pass counts every candidate exactly and, in the null group, all
    # other tokens, so the total needs no extra read.
    marked = items.join(F.broadcast(candidates), items[column] == candidates["item"], "left")
    counts = (marked.groupBy(F.when(F.col("_candidate"), items[column]).alias("item"))
                    .agg(F.count(F.lit(1)).alias("count")))
    with_total = counts.withColumn("total", F.sum("count").over(Window.partitionBy()))
    cut = (support + error) / 2.0
    return (with_total.where(F.col("item").isNotNull()
                             & (F.col("count") >= F.lit(cut) * F.col("total")))
                      .select("item", "count", "total"))


def distinct_sketch(value: Column, lg_k: int = 12) -> Column:
    """HyperLogLog sketch of ``value`` (an aggregate; merge with ``hll_union_agg``)."""
    return F.hll_sketch_agg(value, lg_k)


def distinct_estimate(value: Column, lg_k: int = 12) -> Column:
    """Estimated distinct count of ``value`` (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
