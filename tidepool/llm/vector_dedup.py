"""Near-duplicate vectors by full scans, shard against shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.tables import random_key, written
from tidepool.llm.vectors import common_dimension, embeddings, matrix, usable

LEAST_COSINE = 0.93
SHARD = 8192
SCAN_BLOCK = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling first keeps very long and very short vectors finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def scan(x: np.ndarray, y: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links by a full scan: ``(counts, groups)`` for the rows of ``x``, then those of ``y``.

    Unit vectors of ``x`` are held against those of ``y``, or against each
    other without one. ``groups`` holds the first row that each row is joined
    to by links, so thousands of copies give a row each and not all pairs.
    """
    n = len(x) + (0 if y is None else len(y))
    counts, groups = np.zeros(n, dtype=np.int64), np.arange(n)
    for start in range(0, len(x), SCAN_BLOCK):
        block = x[start:start + SCAN_BLOCK]
        first, others = (start, x[start:]) if y is None else (len(x), y)
        near = block @ others.T >= least
        if y is None:
            near = np.triu(near, 1)
        counts[start:start + len(block)] += near.sum(axis=1)
        counts[first:first + len(others)] += near.sum(axis=0)
        for i in np.flatnonzero(near.any(axis=1)):
            met = groups[first + np.flatnonzero(near[i])]
            if (met != groups[start + i]).any():
                joined = np.append(met, groups[start + i])
                now = np.arange(n)
                now[joined] = joined.min()
                groups = now[groups]
    return counts, groups


def sides(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    """A group's rows that are asked about, and those that ask."""
    asks = group.column("_asks")
    return group.filter(pc.invert(asks)), group.filter(asks)


def near_duplicates(rows: DataFrame, least: float = LEAST_COSINE, shard: int = SHARD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``least``. A label's vectors are dealt into shards of about ``shard``
    rows, and every two shards of the label meet in one task that compares all
    their vectors in double precision, so no link is missed. A task returns
    each linked vector once, with its count of links and its group there, so
    groups of thousands of copies are counted whole without listing their
    pairs. ``kept`` marks the smallest id of each component.

    Vectors that are null, all zero, of another length than most, hold null
    or non-finite components or have no label link with nothing. Rows that
    repeat an id are vectors of their own and share the id's component.
    """
    dimension = common_dimension(rows)
    valid = written(rows.where(usable(dimension) & F.col("label").isNotNull()).select(
        F.monotonically_increasing_id().alias("_row"), "vec_id", "embedding", "label"), "vectors")
    shards = valid.groupBy("label").agg(F.ceil(F.count("*") / shard).cast("int").alias("_shards"))
    dealt = valid.join(shards, "label").withColumn(
        "_shard", (random_key("_row", seed=12) % F.col("_shards")).cast("int"))
    # Each pair of shards meets once, at the smaller one.
    base = dealt.select("_row", "embedding", "label", F.lit(False).alias("_asks"), F.col("_shard").alias("_base"),
                        F.explode(F.sequence("_shard", F.col("_shards") - 1)).alias("_asked"))
    asked = dealt.where("_shard > 0").select(
        "_row", "embedding", "label", F.lit(True).alias("_asks"),
        F.explode(F.sequence(F.lit(0), F.col("_shard") - 1)).alias("_base"),
        F.col("_shard").alias("_asked"))

    def link(group: pa.Table) -> pa.Table:
        parts = [part for part in sides(group) if part.num_rows]
        ids = np.concatenate([part.column("_row").to_numpy() for part in parts])
        vectors = [unit(matrix(part.column("embedding"), dimension)) for part in parts]
        # A shard without vectors leaves nothing to compare with.
        alone = len(parts) == 1
        if alone and group.column("_base")[0] != group.column("_asked")[0]:
            ids, vectors = ids[:0], [vectors[0][:0]]
        counts, groups = scan(vectors[0], None if alone else vectors[1], least)
        linked = counts > 0
        return pa.table({"a": ids[linked], "b": ids[groups[linked]], "n": counts[linked]})

    links = written(base.unionByName(asked).groupBy("label", "_base", "_asked")
                    .applyInArrow(link, "a long, b long, n long"), "found")
    roots = written(components(links.select("a", "b")), "roots")
    counted = links.groupBy(F.col("a").alias("_row")).agg(F.sum("n").alias("n_links"))
    placed = valid.select("_row", "vec_id").join(roots, F.col("_row") == F.col("node")).join(counted, "_row")
    smallest = placed.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    linked = placed.join(smallest, "root").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and its group of them."""
    return near_duplicates(embeddings(spark, tables_dir))
