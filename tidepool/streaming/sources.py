"""Streaming readers over folders of Parquet log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schemas import RECORD_ID, TABLES

# Default watermark delay: the longest lateness the jobs tolerate.
DEFAULT_DELAY = "2 hours"


def read_stream(spark: SparkSession, folder: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` arriving in ``folder``."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def distinct_stream(df: DataFrame, table: str, time: str = "log_time",
                    delay: str | None = DEFAULT_DELAY) -> DataFrame:
    """Drop redelivered copies.

    Without a ``delay`` every record counts once however late it arrives;
    the state store keeps the position of each record seen. With one, the
    stream gets a watermark: positions are forgotten after the delay, and
    records that first arrive later than that are dropped. Only jobs
    that close windows or pair events in time need it.
    """
    if delay is None:
        return df.dropDuplicates(RECORD_ID[table])
    return (df.withWatermark(time, delay)
              .dropDuplicatesWithinWatermark(RECORD_ID[table]))


def flag_deleted(df: DataFrame, value: str) -> DataFrame:
    """Add ``deleted`` = the value is null (a tombstone)."""
    return df.withColumn("deleted", F.col(value).isNull())
