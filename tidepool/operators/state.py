"""Per-key state over ordered records.

``capped_scoreboard`` folds only the first shots of each key, so it is
expressed with a partial top-k window (Spark inserts a ``WindowGroupLimit``
before the shuffle, so a hot key ships at most ``cap + 1`` rows per task).

``process_with_state`` runs caller-supplied Python logic over each key's
records in order with a persistent state object.  Rows are shuffled by key
and sorted, then streamed through ``mapInPandas`` in Arrow batches: memory
holds one batch and the state, never a key's whole history.  Associative
folds (sums, counts, maxima, latest values) should use the scans in
``tidepool.operators.scan`` instead, which also split hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

StepFn = Callable[[Any, Any, pd.DataFrame], tuple[Any, pd.DataFrame]]


def capped_scoreboard(shots: DataFrame, key: str, seq: str, score: Column,
                      cap: int = 10, threshold: int = 8,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Per-key count, best and last score after each of the first ``cap`` shots.

    State per key: the first shot sets count 1, best = last = score; each
    later shot adds 1, sets last and raises best; once count exceeds
    ``cap`` the key is finished and further shots change nothing.  A row is
    emitted after each shot while best > ``threshold`` and not finished.
    Copies (equal ``seq``) share a dense rank, so they are dropped after the
    limit.  ``carry`` names extra columns passed through to the output.
    """
    by_key = Window.partitionBy(key).orderBy(F.col(seq))
    first = (shots.withColumn("_score", F.coalesce(score, F.lit(0)))
                  .withColumn("_rank", F.dense_rank().over(by_key))
                  .where(F.col("_rank") <= cap)
                  .dropDuplicates([key, seq]))
    running = Window.partitionBy(key).orderBy(F.col(seq)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (first.select(
                F.col(key), F.col(seq), *[F.col(c) for c in carry],
                F.row_number().over(by_key).cast("int").alias("count"),
                F.max("_score").over(running).cast("int").alias("best_score"),
                F.col("_score").cast("int").alias("last_score"))
            .where(F.col("best_score") > threshold))


def process_with_state(df: DataFrame, key: str, order: Sequence[str], step: StepFn,
                       schema: StructType | str) -> DataFrame:
    """Run ``step(key, state, rows) -> (state, out)`` over each key in order.

    ``rows`` is a pandas DataFrame of consecutive records of one key, in
    ``order``; a key may arrive in several chunks and ``state`` (``None``
    at first) carries over between them.  ``out`` holds the rows to emit,
    matching ``schema``.  Null keys are skipped.
    """
    ordered = (df.where(F.col(key).isNotNull())
                 .repartition(key)
                 .sortWithinPartitions(key, *order))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[key]
            change = keys.ne(keys.shift()).cumsum()
            outputs = []
            for _, chunk in batch.groupby(change, sort=False):
                k = chunk[key].iat[0]
                if k != current:
                    current, state = k, None
                state, out = step(k, state, chunk.reset_index(drop=True))
                if out is not None and len(out):
                    outputs.append(out)
            if outputs:
                yield pd.concat(outputs, ignore_index=True)

    return ordered.mapInPandas(run, schema)
