"""A uniform shuffle into shards of exact size by a hypergeometric count matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, random_key, running_positions, without_results, written

# The sampler of numpy takes fewer than 10**9 rows at once; larger inputs are
# drawn in strata, each of which fills the shards evenly.
STRATUM_ROWS = 500_000_000


def partition_shard_counts(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard.

    Row ``i`` sums to ``partition_rows[i]``; column sums differ by at most
    one. The matrix has the distribution that a uniform permutation of all
    rows would give.
    """
    rng = np.random.default_rng(seed)
    counts = np.zeros((len(partition_rows), shards), dtype=np.int64)
    done = 0
    first = 0
    while first < len(partition_rows):
        last, rows = first, 0
        while last < len(partition_rows) and (last == first or
                                              rows + partition_rows[last] <= STRATUM_ROWS):
            rows += partition_rows[last]
            last += 1
        shard = np.arange(shards)
        room = ((done + rows) // shards + (shard < (done + rows) % shards)
                - done // shards - (shard < done % shards))
        for i in range(first, last):
            counts[i] = rng.multivariate_hypergeometric(room, partition_rows[i],
                                                        method="marginals")
            room = room - counts[i]
        done += rows
        first = last
    return counts


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 17,
                        key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``: a uniform shuffle into shards of equal row count.

    The count matrix says how many rows each input partition sends to each
    shard. Rows are permuted within their partition, cut at those counts,
    exchanged, and permuted again within the shard; ``slot`` is the gapless
    place there. Shard sizes differ by at most one row. Repeated rows and null
    keys take places of their own; an empty table stays empty. ``rows`` is
    written once below ``spark.checkpoint.dir``, so pass only the columns
    that the result needs. Input columns named ``shard`` or ``slot``, or with an
    underscore in front, are left out unless one is the ``key``.
    """
    spark = rows.sparkSession
    rows = without_results(rows, ["shard", "slot"], [key])
    rows = written(rows.withColumns({
        "_partition": F.spark_partition_id(),
        "_local": random_key(key, F.monotonically_increasing_id(), seed=seed),
        "_final": random_key(key, F.monotonically_increasing_id(), seed=seed + 1)}), "shards")
    sizes = rows.groupBy("_partition").count().orderBy("_partition").collect()
    counts = partition_shard_counts([r["count"] for r in sizes], shards, seed)
    bounds = spark.createDataFrame(
        [(r["_partition"], [int(x) for x in b]) for r, b in zip(sizes, counts.cumsum(axis=1))],
        "_partition int, _bounds array<bigint>")
    place = F.row_number().over(Window.partitionBy("_partition").orderBy("_local")) - 1
    dealt = (rows.withColumn("_place", place).join(bounds, "_partition")
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b <= F.col("_place"))))
             .drop("_partition", "_bounds", "_place", "_local"))
    return running_positions(written(dealt, "shards"), ["shard"], "_final", [],
                             position="slot").drop("_final")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 16 shards of equal row count.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its
    checksum; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
