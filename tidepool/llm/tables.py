"""Written intermediate tables and distributed running positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import run_folder

# Running positions are summed within 2**POSITION_BITS ranges of the sort key
# per group, so the table of range totals stays small at every input size.
POSITION_BITS = 10


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread of shared files,
    and values such as a partition id stay as they were written.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def without_results(rows: DataFrame, results: list[str], needed: list[str]) -> DataFrame:
    """``rows`` less the columns that an operator adds itself or uses inside (``_`` in front), but for ``needed``."""
    return rows.drop(*[c for c in rows.columns
                       if c not in needed and (c.lower() in results or c.startswith("_"))])


def written_place() -> Column:
    """Where a row stands in the order in which its Parquet folder was written.

    Readers deal files out by size, so only the number of the part file and
    the row's place in it keep a sorted table's order.
    """
    name = F.col("_metadata.file_name")
    part, more = (F.coalesce(F.regexp_extract(name, pattern, 1).try_cast("long"), F.lit(0))
                  for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    return F.shiftleft(part, 44) + F.shiftleft(more, 32) + F.col("_metadata.row_index")


def random_key(*columns: str | Column, seed: int = 0) -> Column:
    """A repeatable, uniformly spread 63-bit key of the columns."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit(2**63 - 1))


def running_positions(rows: DataFrame, group: list[str], key: str, ties: list[str],
                      position: str = "position", weight: str | None = None) -> DataFrame:
    """Add the number of rows (or the sum of ``weight``) before each row of its group.

    Rows of a group are ordered by ``key``, which must come from `random_key`,
    then by ``ties``. A group is cut into ranges of the key; each range is
    numbered in its own task and starts after the total of the ranges before
    it, so one hot group never meets in a single task. ``rows`` is read twice:
    pass a written or otherwise cheap table.
    """
    span = "_range"
    ranged = rows.withColumn(span, F.shiftright(F.col(key), 63 - POSITION_BITS).cast("int"))
    measure = F.col(weight) if weight else F.lit(1).cast("long")
    before = Window.partitionBy(*group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*group, span).agg(F.sum(measure).alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
              .drop("_total"))
    inside = Window.partitionBy(*group, span).orderBy(key, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    names = [*group, span]
    starts = starts.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(names)], "_start")
    same = [F.col(c).eqNullSafe(F.col(f"_s{i}")) for i, c in enumerate(names)]
    local = ranged.withColumn("_inside", F.coalesce(F.sum(measure).over(inside), F.lit(0)))
    return (local.join(starts, same, "left")
            .withColumn(position, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop(span, "_start", "_inside", *[f"_s{i}" for i in range(len(names))]))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
