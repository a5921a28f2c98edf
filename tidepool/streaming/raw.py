"""Streaming jobs over raw JSON records: typed rows, retail outputs and quarantine.

A record counts once however late it or a copy arrives. All outputs of a job
are folders of one file sink, whose log commits them together, so a restart
neither loses nor doubles a row in any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.retail import purchase_amount, reward_points
from tidepool.plans import records, retail
from tidepool.streaming.sinks import append_files
from tidepool.streaming.sources import distinct_stream

# Microseconds, so that a date survives being written and read.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
SHOTS = ("topic string, partition int, offset bigint, key string, playerName string, score int, "
         "raw_key binary, raw_value binary, status string")
OUTPUTS = "partition int, offset bigint, key binary, value binary, output string"
QUARANTINE = "quarantine"
STORE = "store"
OUTPUT_FIELDS = ", ".join([*[f"{name} {kind}" for name, kind in records.TRANSACTION_FIELDS],
                           "purchaseAmount double", "rewardAmount bigint", "rewardTotal bigint"])


def decode_shots(raw: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Write shot records by status; rejected ones keep the bytes of key and value."""
    live = distinct_stream(raw.where(F.col("topic") == "shoot"), "raw_records", delay=None)
    rows = records.decoded(live, records.SHOT_FIELDS, F.col("key").alias("raw_key"))
    rejected = F.col("status") == "rejected"
    out = rows.select("topic", "partition", "offset", "key", "playerName", "score",
                      F.when(rejected, F.col("raw_key")).alias("raw_key"),
                      F.when(rejected, F.col("value")).alias("raw_value"), "status")
    return append_files(out, path, checkpoint, trigger_once, ["status"])


def read_shots(spark: SparkSession, path: str) -> DataFrame:
    """All decoded shot records, with their status."""
    return spark.read.schema(SHOTS).parquet(path).select(
        "topic", "partition", "offset", "key", "status", "playerName", "score")


def read_rejected_shots(spark: SparkSession, path: str) -> DataFrame:
    """Records that couldn't be decoded, byte for byte."""
    return (spark.read.schema(SHOTS).parquet(path).where(F.col("status") == "rejected")
            .select("topic", "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value")))


def as_json(*columns: str | Column) -> Column:
    return F.encode(F.to_json(F.struct(*columns), JSON_OPTIONS), "UTF-8")


def retail_outputs(rows: DataFrame) -> DataFrame:
    """``(partition, offset, key, value, output)`` of decoded transactions with their ``raw_key``.

    Each purchase goes, as JSON with a masked card, to the store, the pattern
    and the reward output, and to those of large purchases and of its
    department where it belongs there. Rejected records keep their bytes.
    """
    fields = [name for name, _ in records.TRANSACTION_FIELDS]
    amount = purchase_amount(F.col("price"), F.col("quantity"))
    whole = as_json(*fields)
    customer = F.encode("customerId", "UTF-8")

    def output(name: str | Column, when: Column, key: Column, value: Column) -> Column:
        name = F.lit(name) if isinstance(name, str) else name
        return F.when(when, F.struct(name.alias("output"), key.alias("key"), value.alias("value")))

    ok = F.col("status") == "ok"
    outputs = F.array(
        output(QUARANTINE, F.col("status") == "rejected", F.col("raw_key"), F.col("value")),
        output(STORE, ok, customer, whole),
        output("pattern", ok, customer, as_json("itemPurchased", "price", "purchaseDate", "zipCode")),
        output("reward", ok, customer, as_json(
            "customerId", amount.alias("purchaseAmount"), reward_points(amount).alias("rewardAmount"),
            F.lit(0).cast("bigint").alias("rewardTotal"))),
        output("purchases", ok & (F.col("price") > retail.LARGE_PRICE), as_json("customerId", "purchaseDate"), whole),
        output(F.col("department"), ok & F.col("department").isin(retail.ROUTED_DEPARTMENTS), customer, whole))
    return (retail.masked(rows)
            .select("partition", "offset", F.explode(F.filter(outputs, lambda o: o.isNotNull())).alias("o"))
            .select("partition", "offset", "o.key", "o.value", "o.output"))


def run_retail(raw: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Run the retail job on raw purchase records, one folder per output."""
    live = distinct_stream(raw.where(F.col("topic") == "transactions"), "raw_records", delay=None)
    rows = records.decoded(live, records.TRANSACTION_FIELDS, F.col("key").alias("raw_key"))
    return append_files(retail_outputs(rows), path, checkpoint, trigger_once, ["output"])


def read_retail(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of all outputs but the store and the quarantine; fields an output lacks are null."""
    rows = spark.read.schema(OUTPUTS).parquet(path).where(~F.col("output").isin(STORE, QUARANTINE))
    value = F.from_json(F.decode("value", "UTF-8"), OUTPUT_FIELDS, JSON_OPTIONS)
    return rows.select("output", "partition", "offset", value.alias("v")).select(
        "output", "partition", "offset", "v.*")


def read_records_of(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The keyed records of one output; for the quarantine, the bytes as they came."""
    return spark.read.schema(OUTPUTS).parquet(path).where(F.col("output") == output).drop("output")
