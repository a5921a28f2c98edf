"""Record-level operators: complements, routing and merging.

Most record operators are single Spark expressions (``where``,
``withColumn``, ``explode``).  The ones here fix a rule that is easy to
get wrong: a complement that keeps null-predicate rows, and first-match
routing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_not(df: DataFrame, predicate: Column) -> DataFrame:
    """The exact complement of ``where(predicate)``: null counts as false."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def branch_column(branches: Sequence[tuple[str, Column]], default: str | None) -> Column:
    """Name of the first branch whose predicate holds (``default`` otherwise).

    A null predicate does not match.  Without a default, unmatched rows get
    null and are dropped by ``route``.
    """
    expr = None
    for name, predicate in branches:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def route(df: DataFrame, branches: Sequence[tuple[str, Column]],
          default: str | None = None, column: str = "branch") -> DataFrame:
    """Tag each row with its first matching branch; unmatched rows without a default drop."""
    tagged = df.withColumn(column, branch_column(branches, default))
    return tagged.where(F.col(column).isNotNull())


def split_routes(tagged: DataFrame, names: Sequence[str],
                 column: str = "branch") -> dict[str, DataFrame]:
    """One DataFrame per branch name, all reading the same tagged plan."""
    return {name: tagged.where(F.col(column) == name) for name in names}


def merge(*streams: DataFrame) -> DataFrame:
    """Union of streams of one type, duplicates kept."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def repartition_by_key(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Bring equal keys together (hash partitioning).

    Joins, aggregates and windows on the same keys then need no further
    shuffle.  Aggregations do this implicitly; call it before custom
    per-partition logic.
    """
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
