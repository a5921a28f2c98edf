"""Topic sources and sinks through Spark's Kafka connector, where it is installed.

Readers return the record columns used everywhere else in the library
(``topic, partition, offset, timestamp, key, value``), so every job runs
unchanged on a broker or on Parquet copies of its topics.  Writers take
``key`` and ``value`` columns (binary or string); a null value is a delete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _starting(offsets: dict[str, dict[int, int]] | str) -> str:
    import json
    return offsets if isinstance(offsets, str) else json.dumps(
        {t: {str(p): o for p, o in parts.items()} for t, parts in offsets.items()})


def _records(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)


def _reader(reader, servers: str, topics: Sequence[str] | None, assign: dict | None,
            starting, extra: dict[str, str] | None):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    if assign is not None:
        import json
        reader = reader.option("assign", json.dumps({t: list(p) for t, p in assign.items()}))
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    reader = reader.option("startingOffsets", _starting(starting))
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return reader


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str] | None = None,
                assign: dict[str, Sequence[int]] | None = None,
                starting: dict[str, dict[int, int]] | str = "earliest",
                options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of topics (or assigned partitions) from the given offsets.

    ``starting`` is ``"earliest"``, ``"latest"`` or per-topic, per-partition
    offsets, e.g. ``{"transactions": {0: 900, 1: -2}}`` (-2 means earliest).
    """
    return _records(_reader(spark.read, servers, topics, assign, starting, options).load())


def stream_topics(spark: SparkSession, servers: str, topics: Sequence[str] | None = None,
                  assign: dict[str, Sequence[int]] | None = None,
                  starting: dict[str, dict[int, int]] | str = "earliest",
                  max_offsets_per_trigger: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Stream of topic records; progress is kept in the query's checkpoint."""
    extra = dict(options or {})
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return _records(_reader(spark.readStream, servers, topics, assign, starting, extra).load())


def write_topic(df: DataFrame, servers: str, topic: str,
                options: dict[str, str] | None = None) -> None:
    """Batch write of ``key``/``value`` records to ``topic``."""
    writer = (df.select("key", "value").write.format("kafka")
                .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
