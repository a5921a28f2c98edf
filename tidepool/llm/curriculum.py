"""Mixing sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, random_key, running_positions, without_results, written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
ADDED = ["source_size", "target", "taken", "positions", "share", "slope", "all_words"]
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word targets per source from ``(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn. Targets
    share the sum of all sizes by weight; a source stops at ``max_repeats``
    times its size and its excess goes to the others by weight. Filling the
    sources in the order of their room per weight finds the final level in
    one pass: a source is full if the level among those after it exceeds its
    room.

    Also returns ``slope``: the share of the mix that moves towards the
    source's natural share at the start of training and away from it at the
    end, scaled so that no source's weight falls below zero at any time.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    fill = Window.orderBy("_room", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    weighted = (sizes.withColumn("_turn", turn)
                .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                    (F.col("_turn") % len(weights) + 1).cast("int")))
                .withColumn("_cap", F.col("source_size") * float(max_repeats))
                .withColumn("_room", F.col("_cap") / F.col("_weight"))
                .withColumn("_all", F.sum("source_size").over(everything)))
    level = ((F.col("_all") - F.coalesce(F.sum("_cap").over(fill), F.lit(0.0)))
             / (F.sum("_weight").over(everything)
                - F.coalesce(F.sum("_weight").over(fill), F.lit(0.0))))
    levelled = weighted.withColumn("_level", level).withColumn(
        "_open", F.col("_level") <= F.col("_room"))
    final = F.min_by(F.when(F.col("_open"), F.col("_level")),
                     F.when(F.col("_open"), F.struct("_room", "_turn"))).over(everything)
    shares = (levelled.withColumn("target", F.when(F.col("_open"), final * F.col("_weight"))
                                  .otherwise(F.col("_cap")))
              .withColumn("_share", F.try_divide("target", "_all"))
              .withColumn("_drift", F.try_divide("source_size", "_all") - F.col("_share")))
    # Weights run linearly from share + slope to share - slope.
    limit = F.when(F.col("_drift") != 0, F.col("_share") / F.abs("_drift"))
    scale = F.least(F.lit(1.0), F.coalesce(F.min(limit).over(everything), F.lit(0.0)))
    return (shares.withColumn("slope", F.col("_drift") * scale)
            .select("source", "source_size", "target", F.col("_share").alias("share"), "slope",
                    F.col("_all").alias("all_words")))


def training_time(words: Column, share: Column, slope: Column, total: Column) -> Column:
    """When, between 0 and 1, a source has been asked for ``words`` words.

    The source's weight at time t is ``share + slope * (1 - 2t)``; its
    integral up to t, times ``total``, is the demand so far, and this inverts
    it. The form of the root used stays exact when the slope is zero.
    """
    x = words / total
    top = share + slope
    return F.least(F.lit(1.0), 2 * x / (top + F.sqrt(F.greatest(F.lit(0.0), top * top - 4 * slope * x))))


def mix_sources(rows: DataFrame, size: str = "size", source: str = "source",
                key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 23) -> DataFrame:
    """Rows in training order, each with what the mix takes of it.

    A source's rows form a shuffled stream of words, run through up to
    ``max_repeats`` times; the mix takes the stream up to the source's
    target, so the row at the end may be taken in part. Adds ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``positions`` (the
    training times, from 0 to 1, of each take; empty for rows not taken).
    The result is sorted by the first position, rows not taken last.

    A null source is a source of its own; rows of size 0 take no part; the
    result depends only on the rows, so reruns agree. ``rows`` is written
    once below ``spark.checkpoint.dir``: pass only the columns needed. Other
    input columns named as in ``ADDED``, or with an underscore in front, are left out.
    """
    rows = without_results(rows, ADDED, [size, source, key])
    rows = written(rows.withColumn("_key", random_key(key, seed=seed)), "mix")
    sizes = rows.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    placed = running_positions(rows, [source], "_key", [key, size], position="_before", weight=size)
    joined = placed.join(F.broadcast(targets) if _few(targets) else targets,
                         F.col(source).eqNullSafe(F.col("_source")), "left")
    takes = F.array(*[
        F.struct((F.col("_before") + F.col("source_size") * n).alias("at")) for n in range(max_repeats)])
    words = F.transform(takes, lambda t: F.greatest(F.lit(0).cast("long"), F.least(
        F.col(size), F.round("target").cast("long") - t["at"])))
    started = F.filter(takes, lambda t: (t["at"] < F.round("target")) & (F.col(size) > 0))
    return (joined
            .withColumn("taken", F.aggregate(words, F.lit(0).cast("long"), lambda a, b: a + b))
            .withColumn("positions", F.transform(started, lambda t: training_time(
                t["at"], F.col("share"), F.col("slope"), F.col("all_words"))))
            .drop("_key", "_before", "_source", "share", "slope", "all_words")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), key))


def _few(targets: DataFrame, most: int = 10_000) -> bool:
    """Whether the table of sources is small enough to send to every task."""
    return targets.limit(most + 1).count() <= most


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes, in training order."""
    rows = documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size"))
    return mix_sources(rows).select("doc_id", "size", "source_size", "target", "taken", "positions")
