"""Raw record jobs over ``raw_records``: reading, replay, decoding, ingest.

A raw record is ``topic, partition, offset, timestamp, key, value`` with
binary key and value; ``(topic, partition, offset)`` identifies it and
redelivered copies repeat it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import decode_json
from tidepool.sources.logs import read_records, read_table

TABLE = "raw_records"
RECORD_ID = ["topic", "partition", "offset"]
SHOT_FIELDS = [("playerName", "string"), ("score", "int")]
TRANSACTION_FIELDS = [
    ("firstName", "string"), ("lastName", "string"), ("customerId", "string"),
    ("creditCardNumber", "string"), ("itemPurchased", "string"), ("department", "string"),
    ("quantity", "int"), ("price", "double"), ("purchaseDate", "timestamp"),
    ("zipCode", "string")]
EMPLOYEE_FIELDS = [("empNo", "string"), ("name", "string"), ("department", "string"),
                   ("age", "int"), ("salary", "double"), ("title", "string")]


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def as_text(df: DataFrame) -> DataFrame:
    """Records with key and value decoded to text."""
    return df.select("topic", "partition", "offset", "timestamp",
                     utf8_text(F.col("key")).alias("key"),
                     utf8_text(F.col("value")).alias("value"))


def source_records(spark: SparkSession, tables_dir: str,
                   topics: Sequence[str] | None = None) -> DataFrame:
    """Records of ``topics`` (all by default) from the earliest position, as text."""
    where = F.col("topic").isin(*topics) if topics else None
    return as_text(read_records(spark, tables_dir, TABLE, where=where))


def offset_range(topic: str, starts: dict[int, int]) -> Column:
    """Predicate for replaying ``topic``: each listed partition from its start offset."""
    conds = [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in starts.items()]
    picked = conds[0]
    for c in conds[1:]:
        picked = picked | c
    return (F.col("topic") == topic) & picked


def source_offset_range(spark: SparkSession, tables_dir: str,
                        topic: str = "transactions",
                        starts: dict[int, int] | None = None) -> DataFrame:
    """Replay partition 0 from offset 900 and partition 1 from the start.

    The predicate reaches the Parquet scan, so row groups outside the
    range are skipped.
    """
    starts = starts if starts is not None else {0: 900, 1: 0}
    return as_text(read_records(spark, tables_dir, TABLE,
                                where=offset_range(topic, starts)))


def record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (topic, partition, offset), bytes unchanged."""
    return read_records(spark, tables_dir, TABLE)


def decoded(df: DataFrame, fields, *more: Column) -> DataFrame:
    """Records with status and typed fields decoded from the JSON value, and ``more`` columns."""
    text = utf8_text(F.col("value"))
    return (df.withColumn("_d", decode_json(text, fields))
              .select("topic", "partition", "offset", utf8_text(F.col("key")).alias("key"),
                      "_d.status", *[f"_d.{n}" for n, _ in fields], "value", *more))


def _topic(spark: SparkSession, tables_dir: str, topic: str, fields) -> DataFrame:
    return decoded(read_records(spark, tables_dir, TABLE, where=F.col("topic") == topic),
                   fields)


def decoded_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot records decoded, with the raw value kept for quarantine."""
    return _topic(spark, tables_dir, "shoot", SHOT_FIELDS)


def json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot records decoded into typed rows with a status."""
    return decoded_shots(spark, tables_dir).drop("value")


def decoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records decoded, with the raw value; ISO or epoch-millisecond dates accepted."""
    return _topic(spark, tables_dir, "transactions", TRANSACTION_FIELDS)


def raw_transactions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records decoded into typed rows with a status."""
    return decoded_transactions(spark, tables_dir).drop("value")


def decoded_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records decoded, with the raw value."""
    return _topic(spark, tables_dir, "employees", EMPLOYEE_FIELDS)


def raw_employee_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records decoded into a changelog with deletes."""
    return decoded_employees(spark, tables_dir).drop("value")


def quarantine(decoded_df: DataFrame) -> DataFrame:
    """Rejected records with their raw bytes, for inspection and replay."""
    return (decoded_df.where(F.col("status") == "rejected")
                      .select("topic", "partition", "offset", "key", "value"))


def target_partitions(df: DataFrame, key: str = "line_key") -> DataFrame:
    """Partition 1 for keys containing '1' or '2', else 0 (null keys too)."""
    rule = F.when(F.col(key).contains("1") | F.col(key).contains("2"), 1).otherwise(0)
    return df.withColumn("target_partition", rule.cast("int"))


def partition_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records with the partition chosen by the key rule."""
    df = read_records(spark, tables_dir, "text_lines", ["log_offset", "line_key"])
    return target_partitions(df).select("log_offset", "line_key", "target_partition")


# Reference SQL (DuckDB) stating what the jobs above return.
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM raw_records"

RULE_PARTITIONS_SQL = """
SELECT DISTINCT log_offset, line_key,
       CASE WHEN contains(line_key, '1') OR contains(line_key, '2') THEN 1 ELSE 0 END
       AS target_partition
FROM text_lines
"""


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw records in repeated runs; return the committed progress.

    The first run takes everything; a second run finds nothing new and
    commits nothing.  Target and progress live in a fresh folder under the
    session's checkpoint root.
    """
    from tidepool.session import run_folder
    from tidepool.sources import ingest
    root = run_folder(spark, "incremental_ingest")
    source = read_table(spark, tables_dir, TABLE)
    for _ in range(2):
        ingest.ingest_run(spark, source, f"{root}/target", f"{root}/state")
    return ingest.committed_progress(spark, f"{root}/state").select(
        "topic", "partition", "next_offset")


def publish_decoded(decoded_df: DataFrame, out_dir: str) -> dict[str, str]:
    """Write decoded records and quarantine the rejected ones with their raw bytes.

    ``records`` holds ok and deleted rows (a delete is a tombstone with null
    fields); ``quarantine`` holds rejected rows with the undecoded value.
    Both outputs are overwritten as a whole, so a rerun is harmless.
    """
    from tidepool.sources.sinks import write_table
    good = decoded_df.where(F.col("status") != "rejected").drop("value")
    return {"records": write_table(good, f"{out_dir}/records"),
            "quarantine": write_table(quarantine(decoded_df), f"{out_dir}/quarantine")}


def publish_distinct(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the raw log without redelivered copies."""
    from tidepool.sources.sinks import write_table
    return write_table(record_dedup(spark, tables_dir), out_dir)


def publish_by_rule(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write text records into one folder per target partition."""
    from tidepool.sources.sinks import write_table
    df = read_records(spark, tables_dir, "text_lines")
    return write_table(target_partitions(df), out_dir, partition_by=["target_partition"])
