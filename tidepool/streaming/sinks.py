"""Exactly-once streaming sinks.

``KeyedTable`` keeps an updatable table keyed by some columns.  Each
micro-batch upserts its rows into a new version folder named by the batch
id and then records the batch id as committed.  A batch replayed after a
failure rewrites the same version from the same previous version, so
restarts never lose or double a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    """An updatable table keyed by ``keys``, kept as a changelog of micro-batches.

    Each micro-batch writes only the rows it changed, into a folder named by
    its batch id, and then commits the id.  Reading takes, per key, the row
    of the latest committed batch.  A replayed batch overwrites its own
    folder, so restarts never lose or double results, and a batch costs the
    size of its changes, not of the table.  ``combine(previous, batch)``,
    when given, merges the stored rows of the touched keys with the batch
    (for aggregates kept outside the state store, such as a running argmax).
    """

    def __init__(self, path: str, keys: Sequence[str], combine=None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.combine = combine

    def _committed(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema("batch_id bigint").parquet(f"{self.path}/_commits")
        except AnalysisException:
            return None

    def _base(self, spark: SparkSession, before: int | None) -> tuple[int | None, DataFrame | None]:
        """Latest compacted snapshot usable for reads before ``before``."""
        try:
            bases = spark.read.parquet(f"{self.path}/base")
        except AnalysisException:
            return None, None
        ids = bases.select("upto").distinct()
        if before is not None:
            ids = ids.where(F.col("upto") < before)
        upto = ids.agg(F.max("upto")).first()[0]
        if upto is None:
            return None, None
        return upto, bases.where(F.col("upto") == upto).drop("upto")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Latest committed row per key (only batches before ``before`` if given)."""
        commits = self._committed(spark)
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        try:
            changes = spark.read.parquet(f"{self.path}/changes")
        except AnalysisException:
            return None
        committed = changes.join(commits.withColumnRenamed("batch_id", "batch"), "batch",
                                 "left_semi")
        upto, base = self._base(spark, before)
        if base is not None:
            committed = (committed.where(F.col("batch") > upto)
                         .unionByName(base.withColumn("batch", F.lit(upto).cast("int")),
                                      allowMissingColumns=True))
        payload = [c for c in changes.columns if c not in self.keys and c != "batch"]
        latest = F.max(F.struct(F.col("batch"), *[F.col(c) for c in payload])).alias("_l")
        return (committed.groupBy(*self.keys).agg(latest)
                         .select(*self.keys, *[F.col(f"_l.{c}").alias(c) for c in payload]))

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as a snapshot that later reads start from.

        Reads then take the snapshot plus the batches committed after it,
        so their cost stops growing with the number of micro-batches.
        Nothing is deleted.  Returns the last batch the snapshot covers.
        """
        commits = self._committed(spark)
        if commits is None:
            return None
        upto = commits.agg(F.max("batch_id")).first()[0]
        current = self.read(spark, before=upto + 1)
        current.write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")
        return upto

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        if self.combine is not None:
            previous = self.read(spark, before=batch_id)
            touched = None if previous is None else previous.join(
                batch.select(*self.keys).distinct(), self.keys, "left_semi")
            rows = self.combine(touched, batch)
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite") \
            .parquet(f"{self.path}/_commits/batch={batch_id}")


def append_files(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True,
                 partition_by: Sequence[str] = ()):
    """Start an append-mode Parquet file sink (exactly once via its log).

    With ``partition_by``, each value has a folder of its own. The log commits
    a micro-batch's files in all folders at once.
    """
    writer = (df.writeStream.format("parquet").outputMode("append").partitionBy(*partition_by)
                .option("path", path).option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def keyed_table_sink(df: DataFrame, table: KeyedTable, checkpoint: str,
                     output_mode: str = "update", trigger_once: bool = True):
    """Start a query that upserts each micro-batch into ``table``."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(table)
                .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def console(df: DataFrame, label: str, trigger_once: bool = True):
    """Print every row of each micro-batch with a label column (a console sink)."""
    writer = (df.select(F.lit(label).alias("label"), *df.columns).writeStream
                .format("console").option("truncate", "false")
                .option("numRows", 2**31 - 1).outputMode("append"))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
