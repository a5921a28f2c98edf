"""Incremental ingest and upserts into persistent Parquet tables.

Both jobs commit by *versions*: a run writes its data into a folder named
after the next version and only then records the version in a progress
(or commit) table.  A run that stops before committing leaves a folder
that no reader looks at and that the next run overwrites, so a retry
never duplicates data, and a run with nothing new commits nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidepool.operators.tables import compact

PROGRESS_SCHEMA = "topic string, partition int, next_offset bigint, version bigint"
MERGE_COMMITS_SCHEMA = "version bigint, applied_upto bigint, parts int, rewritten array<int>"


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def _latest_version(df: DataFrame | None) -> int:
    if df is None:
        return 0
    value = df.agg(F.max("version")).first()[0]
    return int(value) if value is not None else 0


def committed_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Committed next offset per (topic, partition); empty before the first run."""
    progress = _read_or_none(spark, f"{state_dir}/progress", PROGRESS_SCHEMA)
    if progress is None:
        return spark.createDataFrame([], PROGRESS_SCHEMA).drop("version")
    latest = progress.agg(F.max("version").alias("version"))
    return progress.join(latest, "version").drop("version")


def ingested(spark: SparkSession, target_dir: str, state_dir: str) -> DataFrame | None:
    """All committed ingested records (uncommitted run folders are ignored)."""
    version = _latest_version(_read_or_none(spark, f"{state_dir}/progress", PROGRESS_SCHEMA))
    if version == 0:
        return None
    return spark.read.parquet(target_dir).where(F.col("run") <= version).drop("run")


def not_yet_ingested(source: DataFrame, progress: DataFrame) -> DataFrame:
    """The records at or after each partition's next offset; all of partitions without one.

    The offsets, one per topic partition, become plain comparisons that Spark
    pushes into the scan, so files and row groups read before are skipped.
    """
    for topic, partition, offset in progress.select("topic", "partition", "next_offset").collect():
        if topic is not None and partition is not None:
            source = source.where(F.col("topic").isNull() | F.col("partition").isNull()
                                  | (F.col("topic") != topic) | (F.col("partition") != partition)
                                  | (F.col("offset") >= offset))
    return source


def ingest_run(spark: SparkSession, source: DataFrame, target_dir: str, state_dir: str,
               record_id: Sequence[str] = ("topic", "partition", "offset")) -> bool:
    """Append the records after each partition's committed offset; commit progress.

    Returns whether anything new was committed.
    """
    previous = _read_or_none(spark, f"{state_dir}/progress", PROGRESS_SCHEMA)
    version = _latest_version(previous) + 1
    progress = committed_progress(spark, state_dir)
    fresh = not_yet_ingested(source, progress).dropDuplicates(list(record_id))
    run_path = f"{target_dir}/run={version}"
    fresh.write.mode("overwrite").parquet(run_path)
    written = spark.read.parquet(run_path)
    advanced = (written.groupBy("topic", "partition")
                       .agg((F.max("offset") + 1).alias("next_offset")))
    if advanced.isEmpty():
        _remove_own_folder(spark, run_path)
        return False
    merged = (progress.unionByName(advanced).groupBy("topic", "partition")
                      .agg(F.max("next_offset").alias("next_offset")))
    merged.write.mode("overwrite").parquet(f"{state_dir}/progress/version={version}")
    return True


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (an empty run's output)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def _merge_commits(spark: SparkSession, target_dir: str) -> DataFrame | None:
    return _read_or_none(spark, f"{target_dir}/commits", MERGE_COMMITS_SCHEMA)


def merged_parts(spark: SparkSession, target_dir: str) -> dict[int, str]:
    """The folder with the committed rows of each part of a merge target, by part number."""
    commits = _merge_commits(spark, target_dir)
    if commits is None:
        return {}
    latest = (commits.select("version", F.explode("rewritten").alias("part"))
              .groupBy("part").agg(F.max("version").alias("version")))
    # One small row for each part, however many merges there were.
    return {r["part"]: f"{target_dir}/data/version={r['version']}/part={r['part']}"
            for r in latest.collect()}


def merged_table(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """Committed rows of a merge target (tombstones included); None before its first change."""
    folders = merged_parts(spark, target_dir)
    return spark.read.parquet(*folders.values()) if folders else None


def applied_upto(spark: SparkSession, target_dir: str) -> int | None:
    """Largest sequence number applied by the committed merges (to resume)."""
    commits = _merge_commits(spark, target_dir)
    return None if commits is None else commits.agg(F.max("applied_upto")).first()[0]


def merge_batch(spark: SparkSession, changes: DataFrame, target_dir: str,
                keys: Sequence[str], seq: str, columns: Sequence[str], parts: int = 32) -> int:
    """Upsert a batch of changes (with ``deleted``) into the target; returns the version.

    The target keeps the latest change per key *including tombstones*, so
    applying a batch twice, or an older batch again, changes nothing.  It is
    split into ``parts`` by key hash, a number that its first merge fixes:
    choose one that leaves a few GB to a part.  A merge reads and rewrites
    only the parts with changed keys, into a new version folder, and then
    commits which those are.
    """
    commits = _merge_commits(spark, target_dir)
    version = _latest_version(commits) + 1
    if version > 1:
        parts = commits.agg(F.max("parts")).first()[0]
    cols = list(dict.fromkeys([*keys, seq, *columns, "deleted"]))
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    touched = [r[0] for r in changes.dropna(subset=list(keys)).select(part).distinct().collect()]
    if touched:
        both = changes.select(*cols)
        folders = merged_parts(spark, target_dir)
        current = [folders[p] for p in touched if p in folders]
        if current:
            both = spark.read.parquet(*current).select(*cols).unionByName(both)
        # Rebalancing gives a part few files, but several tasks if it is large.
        (compact(both, keys, seq, cols).withColumn("part", part).hint("rebalance", F.col("part"))
         .write.mode("overwrite").partitionBy("part").parquet(f"{target_dir}/data/version={version}"))
    upto = changes.agg(F.max(seq)).first()[0]
    spark.createDataFrame([(version, upto, parts, touched)], MERGE_COMMITS_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{target_dir}/commits")
    return version


def extend_history(spark: SparkSession, history_dir: str, changes: DataFrame,
                   keys: Sequence[str], seq: str, columns: Sequence[str]) -> int:
    """Extend a version history with a batch of later changes; returns the batch number.

    The history has one row per version with ``valid_from`` and ``valid_to``
    (null while current).  Closed versions are written once, into an
    append-only folder per batch, and never rewritten; only the open
    versions (one per live key) are rewritten per batch.  A delete closes the
    key's open version and opens nothing.  Each commit keeps the last applied
    ``seq``: changes up to it, such as redelivered copies, are passed over,
    and so are copies within the batch.
    """
    from tidepool.operators.scan import last_before, offset_bucket
    commits = _read_or_none(spark, f"{history_dir}/commits", "version bigint, applied_upto bigint")
    version = _latest_version(commits) + 1
    cols = [*keys, *columns]
    applied = commits.agg(F.max("applied_upto")).first()[0] if commits is not None else None
    if applied is not None:
        changes = changes.where(F.col(seq) > applied)
    changes = changes.dropDuplicates([*keys, seq])
    upto = changes.agg(F.max(seq)).first()[0]
    nxt = last_before(changes, keys, [-F.col(seq)], F.col(seq), "valid_to",
                      -offset_bucket(F.col(seq)))
    fresh = (nxt.where(~F.col("deleted"))
                .select(*cols, F.col(seq).alias("valid_from"), "valid_to"))
    first_new = changes.groupBy(*keys).agg(F.min(seq).alias("_closes_at"))
    if version > 1:
        open_rows = spark.read.parquet(f"{history_dir}/open/version={version - 1}")
        closing = (open_rows.join(first_new, list(keys))
                            .withColumn("valid_to", F.col("_closes_at")).drop("_closes_at"))
        still_open = open_rows.join(first_new, list(keys), "left_anti")
    else:
        closing = None
        still_open = None
    closed = fresh.where(F.col("valid_to").isNotNull())
    if closing is not None:
        closed = closed.unionByName(closing.select(*closed.columns))
    opened = fresh.where(F.col("valid_to").isNull())
    if still_open is not None:
        opened = opened.unionByName(still_open.select(*opened.columns))
    closed.write.mode("overwrite").parquet(f"{history_dir}/closed/batch={version}")
    opened.write.mode("overwrite").parquet(f"{history_dir}/open/version={version}")
    spark.createDataFrame([(version, applied if upto is None else upto)],
                          "version bigint, applied_upto bigint").write.mode("overwrite") \
        .parquet(f"{history_dir}/commits/batch={version}")
    return version


def read_history(spark: SparkSession, history_dir: str) -> DataFrame | None:
    """Closed versions of committed batches plus the latest open versions."""
    version = _latest_version(_read_or_none(spark, f"{history_dir}/commits", "version bigint"))
    if version == 0:
        return None
    closed = spark.read.parquet(f"{history_dir}/closed").where(F.col("batch") <= version).drop("batch")
    opened = spark.read.parquet(f"{history_dir}/open/version={version}")
    return closed.unionByName(opened.select(*closed.columns))


def merge_since(spark: SparkSession, changes: DataFrame, target_dir: str,
                keys: Sequence[str], seq: str, columns: Sequence[str]) -> int | None:
    """Resume merging: apply only the changes after the last applied ``seq``.

    Returns the new version, or None when nothing is new (the target is
    left unchanged).
    """
    upto = applied_upto(spark, target_dir)
    fresh = changes if upto is None else changes.where(F.col(seq) > upto)
    if fresh.isEmpty():
        return None
    return merge_batch(spark, fresh, target_dir, keys, seq, columns)
