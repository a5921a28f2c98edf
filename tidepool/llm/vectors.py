"""Reading embedding tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def usable(dimension: int, vector: str = "embedding") -> Column:
    """Whether a vector has ``dimension`` finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimension) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_dimension(rows: DataFrame, vector: str = "embedding") -> int:
    """The length that most vectors have; 0 without any vector."""
    found = (rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    return found["n"] if found else 0


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """A list column of equal lengths as rows of a double-precision matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
