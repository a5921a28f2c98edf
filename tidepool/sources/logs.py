"""Reading decoded topic logs with explicit schemas.

Logs are delivered at least once: a redelivered record is an exact copy of
the first delivery, with the same identifying columns (``log_offset`` for
decoded logs).  Every job counts a record once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tidepool.schemas import RECORD_ID, TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str, name: str,
             columns: Sequence[str | Column] | None = None,
             where: Column | None = None) -> DataFrame:
    """Read a log, keep ``columns`` and filter ``where``, copies still present.

    Selecting and filtering first lets the scan prune columns and push the
    predicate into Parquet; deduplication happens after, on fewer bytes.
    Predicates must be true or false alike for all copies of a record,
    which holds for any predicate on the record's own columns.
    """
    df = read_table(spark, tables_dir, name)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def distinct_records(df: DataFrame, id_cols: Sequence[str] = ("log_offset",)) -> DataFrame:
    """Drop redelivered copies, keeping one row per record id.

    Copies are exact, so grouping on every selected column (which include
    the record id) equals grouping on the id.  Spark runs that as a hash
    aggregate with map-side combining; keeping other columns through
    ``first()`` would fall back to a sort-based aggregate for strings and
    bytes.  The id is near-unique, so the shuffle cannot skew.
    """
    missing = [c for c in id_cols if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} are not selected")
    return df.distinct()


def read_records(spark: SparkSession, tables_dir: str, name: str,
                 columns: Sequence[str | Column] | None = None,
                 where: Column | None = None) -> DataFrame:
    """``read_log`` followed by ``distinct_records`` on the table's record id."""
    ids = RECORD_ID[name]
    if columns is not None:
        names = [c for c in columns if isinstance(c, str)]
        missing = [c for c in ids if c not in names]
        columns = list(missing) + list(columns)
    return distinct_records(read_log(spark, tables_dir, name, columns, where), ids)
