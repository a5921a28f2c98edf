"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is
written before the next stage reads it. All but the last return the columns
of their input. Rows may repeat, and every column may hold nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.curriculum import mix_sources, word_count
from tidepool.llm.lines import remove_boilerplate
from tidepool.llm.packing import pack_in_order, tokenised
from tidepool.llm.shingle_join import link_documents
from tidepool.llm.tables import written, written_place
from tidepool.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that stand on many sources; ``n_chars`` follows the text."""
    used = ("doc_id", "text", "source")
    # Other columns travel in one, so their names can't meet the operator's own.
    others = F.struct(F.lit(0).alias("_none"), *[c for c in docs.columns if c not in used])
    cleaned = remove_boilerplate(docs.select(*used, others.alias("_others")))
    columns = {c: F.col(c if c in used else f"_others.`{c}`").alias(c) for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = (F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
                              .cast(docs.schema["n_chars"].dataType).alias("n_chars"))
    return cleaned.select(*columns.values())


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    ``docs`` must be read from Parquet: rows are told apart by their place in
    it, so unlike texts stay whatever their ids.
    """
    placed = docs.withColumn("_place", written_place())
    linked = link_documents(placed.select(F.col("_place").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_place"), "component_id")
    first = (placed.select("_place", "doc_id").join(linked, "_place").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_place"))["_place"].alias("_place")))
    return placed.join(first, "_place", "left_semi").drop("_place")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources begins it.

    ``docs`` must be read from Parquet, as rows are told apart by their place in it.
    """
    placed = docs.withColumn("_place", written_place())
    mixed = mix_sources(placed.select(F.col("_place").alias("doc_id"), "source", word_count().alias("size"))).select(
        F.col("doc_id").alias("_place"), F.explode("positions").alias("_position"))
    return placed.join(mixed, "_place").orderBy("_position", "_place").select(*[docs[c] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, numbered in training order.

    ``docs`` must be read from Parquet: its written order is the training order.
    """
    placed = docs.select("doc_id", "text", written_place().alias("_place"))
    return pack_in_order(tokenised(placed, also=("_place",)), "_place")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "corpus")
    return docs
