"""Nearest vectors by multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import random_key, written
from tidepool.llm.vectors import common_dimension, embeddings, matrix, usable

SAMPLE = 10_000
AUDITS = 250
AUDIT_RECALL = 0.97
BLOCK = 8192
PARTS = 4
BITS = 16


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> np.ndarray:
    """A projection to 64 axes whose signs lose least, by iterative quantisation.

    Principal axes come first; then rotation and signs are fitted to each
    other in turns. Fewer than 64 dimensions are first spread over 64 axes.
    """
    bits = PARTS * BITS
    rng = np.random.default_rng(8)
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    if axes.shape[1] < bits:
        axes = axes @ np.linalg.qr(rng.normal(size=(bits, axes.shape[1])))[0].T
    seen = sample @ axes
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(seen @ turn).T @ seen)
        turn = (left @ right).T
    return axes @ turn


def codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Four 16-bit substrings of each vector's binary code."""
    signs = (vectors @ projection > 0).reshape(len(vectors), PARTS, BITS)
    return (signs * (1 << np.arange(BITS))).sum(axis=2).astype(np.uint16)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that makes all vectors equally long, so the largest inner product is the smallest angle."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.hstack([vectors, rest[:, None]])


def audited_radius(sample: np.ndarray, queries: np.ndarray, projection: np.ndarray, longest: float,
                   k: int) -> int:
    """The Hamming radius that holds ``AUDIT_RECALL`` of the true neighbours within the sample.

    Neighbours in the whole table are at least as near, so recall there is
    as high or higher.
    """
    k = min(k + 1, len(sample))
    own = codes(np.hstack([queries, np.zeros((len(queries), 1))]), projection)
    near = np.argpartition(-(queries @ sample.T), k - 1, axis=1)[:, :k]
    theirs = codes(lifted(sample, longest), projection)[near]
    distances = np.bitwise_count(theirs ^ own[:, None, :]).sum(axis=2)
    return int(np.quantile(np.sort(distances, axis=1)[:, 1:] if k > 1 else distances, AUDIT_RECALL))


class SubstringIndex:
    """Rows of codes by each of their substrings."""

    def __init__(self, found: np.ndarray):
        self.codes = found
        self.lists = []
        for part in range(PARTS):
            order = np.argsort(found[:, part], kind="stable")
            values, starts = np.unique(found[order, part], return_index=True)
            self.lists.append((order, values, np.append(starts, len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows within ``radius`` of ``code``.

        If the substrings' own radii plus one add up to ``radius`` plus one,
        a code within the radius is within its own radius in some substring.
        """
        hit = np.zeros(len(self.codes), dtype=bool)
        for part, (order, values, starts) in enumerate(self.lists):
            own = (radius + 1) // PARTS + (part < (radius + 1) % PARTS) - 1
            buckets = np.bitwise_count(values ^ code[part]) <= own
            hit[order[np.repeat(buckets, np.diff(starts))]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest(rows: DataFrame, is_query, k: int = 20, block: int = BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found per query.

    The rotation and the search radius are learned on at most ``SAMPLE``
    vectors; every vector is indexed. Queries and candidates meet in blocks:
    each task indexes one block of candidates and probes it with one block of
    queries, widening the radius while it finds fewer than ``k``. Codes
    only choose candidates; scores are inner products in double precision
    of the original vectors. Ties go to the smaller id.

    Vectors that are null, all zero, of another length than most, or that hold
    null or non-finite components take no part. Rows with the query's own id
    are not its candidates.
    """
    dimension = common_dimension(rows)
    rows = rows.where(usable(dimension)).select("vec_id", "embedding", is_query.alias("asks"))
    total, longest = rows.agg(F.count("*"), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = float(np.sqrt(longest))
    drawn = matrix(rows.orderBy(random_key("vec_id", seed=9), "vec_id").limit(SAMPLE).select("embedding")
                   .toArrow().column(0), dimension)
    projection = learn_rotation(lifted(drawn, longest))
    radius = audited_radius(drawn, drawn[:AUDITS], projection, longest, k)

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, vectors = left.column("vec_id").to_numpy(), matrix(left.column("embedding"), dimension)
            index = SubstringIndex(codes(lifted(vectors, longest), projection))
            asked = matrix(right.column("embedding"), dimension)
            own = codes(np.hstack([asked, np.zeros((len(asked), 1))]), projection)
            for query, vector, code in zip(right.column("vec_id").to_numpy(), asked, own):
                for wider in range(radius, PARTS * BITS + 1, 2):
                    near = index.within(code, wider)
                    near = near[ids[near] != query]
                    if len(near) >= k:
                        break
                else:
                    near = np.flatnonzero(ids != query)
                scores = vectors[near] @ vector
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    asked = written(rows.where("asks"), "queries")
    parts = -(-total // block)
    groups = -(-asked.count() // block)
    place = random_key("vec_id", seed=10)
    base = rows.select("vec_id", "embedding", (place % parts).cast("int").alias("part"),
                       F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))).alias("turn"))
    asked = asked.select("vec_id", "embedding", (place % max(groups, 1)).cast("int").alias("turn"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = base.groupBy("part", "turn").cogroup(asked.groupBy("part", "turn")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every vector whose id is divisible by 20."""
    return nearest(embeddings(spark, tables_dir), F.col("vec_id") % 20 == 0)
