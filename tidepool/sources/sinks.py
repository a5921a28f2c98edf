"""Sinks: tables, keyed binary records, console and per-record side effects.

Table writes overwrite their target as a whole, so a retried job leaves
exactly one copy of its output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` (optionally one folder per partition value)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(text, "UTF-8")


def big_endian_long(value: Column) -> Column:
    """A 64-bit integer as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def decode_big_endian_long(raw: Column) -> Column:
    """Inverse of :func:`big_endian_long`."""
    return F.conv(F.hex(raw), 16, -10).cast("bigint")


def keyed_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Rows shaped as keyed binary records (``key``, ``value``)."""
    return df.select(key.alias("key"), value.alias("value"))


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Prefix rows with a ``label`` column for console output."""
    return df.select(F.lit(label).alias("label"), *df.columns)


def print_rows(df: DataFrame, label: str) -> None:
    """Print every row with its label (batch), fetching one partition at a time."""
    for row in labelled(df, label).toLocalIterator():
        print(*row, sep=", ")


def foreach_record(df: DataFrame, effect: Callable[[Row], None]) -> None:
    """Run ``effect`` once per record on the executors (batch)."""
    def run(rows: Iterable[Row]) -> None:
        for row in rows:
            effect(row)
    df.foreachPartition(run)
