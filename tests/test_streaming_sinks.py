"""Keyed streaming tables: per-batch changes, replays and compaction."""

from __future__ import annotations

from tidepool.streaming.sinks import KeyedTable


def rows(table, spark):
    return sorted(tuple(r) for r in table.read(spark).select("word", "count").collect())


def test_keyed_table_upserts_replays_and_compacts(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", ["word"])
    schema = "word string, count bigint"
    table(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table(spark.createDataFrame([("a", 2)], schema), 1)
    table(spark.createDataFrame([("a", 2)], schema), 1)  # a replayed batch
    assert rows(table, spark) == [("a", 2), ("b", 1)]
    assert table.compact(spark) == 1
    assert rows(table, spark) == [("a", 2), ("b", 1)]
    table(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    assert rows(table, spark) == [("a", 2), ("b", 5), ("c", 1)]
    # Reads as of an earlier batch ignore snapshots taken later.
    assert sorted(tuple(r) for r in table.read(spark, before=1).select("word", "count")
                  .collect()) == [("a", 1), ("b", 1)]
