"""Time windows, closing rules and late records.

Tumbling and hopping windows are Spark's ``window`` grouping (partial
aggregation, so hot keys are combined before the shuffle).  Data-driven
sliding windows and sessions are computed with time-bucketed windows so
that no key's whole history lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.scan import max_before, offset_bucket


def window_counts(df: DataFrame, key: str, time: str, size: str,
                  slide: str | None = None) -> DataFrame:
    """Counts per key and epoch-aligned ``[start, end)`` window.

    Tumbling with ``slide=None``; hopping otherwise (each record falls in
    size/slide windows).
    """
    win = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    return (df.groupBy(F.col(key), win.alias("w")).count()
              .select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "count"))


def closed_windows(counts: DataFrame, watermark: Column) -> DataFrame:
    """Only windows whose end is at or before ``watermark`` (a scalar column)."""
    return counts.where(F.col("window_end") <= watermark)


def sliding_counts(df: DataFrame, key: str, time: str, size_ms: int = 60_000,
                   bucket_ms: int = 600_000) -> DataFrame:
    """Data-driven sliding windows: one per distinct window content.

    Candidate window ends are every record time t (ms) and every
    t + size + 1 ms; an end e covers ``[e − size, e]``, both inclusive.
    Records are weighted per (key, ms) with partial aggregation, then each
    end sums the weights in range.  The range sum runs per (key, time
    bucket of width ``bucket_ms`` ≥ size): records are copied into the next
    bucket when their reach crosses it, so each task holds one bucket of
    one key.  Marks and weights meet in one shuffle by (key, bucket).
    """
    if bucket_ms < size_ms:
        raise ValueError("bucket_ms must be at least size_ms")
    ms = F.unix_millis(F.col(time))
    weights = (df.select(F.col(key), ms.alias("t")).groupBy(key, "t")
                 .agg(F.count(F.lit(1)).alias("w")))
    def bucket_of(c: Column) -> Column:
        return F.floor(c / F.lit(bucket_ms))

    # array_distinct drops the second copy of a weight whose reach stays
    # inside its own bucket.
    points = weights.select(key, F.explode(F.array_distinct(F.array(
        # the record's own weight, in its bucket and (if it reaches) the next
        F.struct(F.col("t").alias("p"), F.col("w"), F.lit(False).alias("is_end"),
                 bucket_of(F.col("t")).alias("b")),
        F.struct(F.col("t").alias("p"), F.col("w"), F.lit(False).alias("is_end"),
                 bucket_of(F.col("t") + size_ms).alias("b")),
        # candidate window ends at t and t + size + 1
        F.struct(F.col("t").alias("p"), F.lit(0).cast("bigint").alias("w"),
                 F.lit(True).alias("is_end"), bucket_of(F.col("t")).alias("b")),
        F.struct((F.col("t") + size_ms + 1).alias("p"), F.lit(0).cast("bigint").alias("w"),
                 F.lit(True).alias("is_end"), bucket_of(F.col("t") + size_ms + 1).alias("b")),
    ))).alias("x")).select(key, "x.*")
    per_point = (points.repartition(key, "b")
                       .groupBy(key, "b", "p")
                       .agg(F.sum("w").alias("w"), F.max("is_end").alias("is_end")))
    frame = Window.partitionBy(key, "b").orderBy("p").rangeBetween(-size_ms, 0)
    summed = per_point.withColumn("count", F.sum("w").over(frame))
    return (summed.where(F.col("is_end") & (F.col("count") > 0)
                         & (bucket_of(F.col("p")) == F.col("b")))
                  .select(key,
                          F.timestamp_millis(F.col("p") - size_ms).alias("window_start"),
                          F.timestamp_millis(F.col("p")).alias("window_end"),
                          F.col("count").cast("bigint").alias("count")))


def sessions(df: DataFrame, key: str, time: str, gap_seconds: int = 60,
             bucket_seconds: int = 600, record_id: str | None = None) -> DataFrame:
    """Sessions per key: records at most ``gap`` apart (inclusive) share one.

    Reports ``session_start`` (first time), ``session_end`` (last time) and
    ``count``.  Gaps and islands over (key, time bucket): inside a bucket,
    a record more than ``gap`` after its predecessor starts a session; a
    small per-bucket summary (first and last time, last local start)
    carries the previous time and the open session across buckets, so a
    hot key's history is split over many tasks (one per ``bucket_seconds``;
    sessions may span any number of buckets).  With ``record_id``, exact
    redelivered copies are dropped inside the bucket shuffle.
    """
    gap = gap_seconds * 1_000_000
    ids = [F.col(record_id)] if record_id else []
    points = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
                .select(F.col(key), F.unix_micros(F.col(time)).alias("t"), *ids))
    # The filters are stated (rather than left for Spark to infer on one
    # side of the join below) so both uses of the bucket shuffle match and
    # Spark runs it once.
    staged = (points.withColumn("b", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
                    .where(F.col("b").isNotNull())
                    .repartition(key, "b"))
    if record_id:
        staged = staged.distinct()
    in_bucket = Window.partitionBy(key, "b").orderBy("t")
    prev = F.lag("t").over(in_bucket)
    local = (staged.withColumn("_start", F.when(prev.isNotNull() & (F.col("t") - prev > gap),
                                                F.col("t")))
                   .withColumn("_local_sid", F.max("_start").over(
                       in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    earlier = Window.partitionBy(key).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    summary = (local.groupBy(key, "b")
                    .agg(F.min("t").alias("_first"), F.max("t").alias("_last"),
                         F.max("_start").alias("_last_local_start"))
                    .withColumn("_prev_last", F.max("_last").over(earlier))
                    .withColumn("_first_start", F.when(
                        F.col("_prev_last").isNull()
                        | (F.col("_first") - F.col("_prev_last") > gap), F.col("_first")))
                    .withColumn("_bucket_start", F.coalesce("_last_local_start", "_first_start"))
                    .withColumn("_carried", F.last("_bucket_start", ignorenulls=True).over(earlier))
                    .select(key, "b", "_first_start", "_carried"))
    labelled = local.join(summary, [key, "b"]).withColumn(
        "sid", F.coalesce("_local_sid", "_first_start", "_carried"))
    return (labelled.groupBy(key, "sid")
            .agg(F.max("t").alias("last"), F.count(F.lit(1)).alias("count"))
            .select(key, F.timestamp_micros(F.col("sid")).alias("session_start"),
                    F.timestamp_micros(F.col("last")).alias("session_end"),
                    F.col("count").cast("bigint").alias("count")))


def flag_late(df: DataFrame, partition: str, seq: str, time: str,
              size: str = "1 minute", grace_seconds: int = 0,
              span: int = 1 << 20, distinct_on: list[str] | None = None) -> DataFrame:
    """Add ``window_start`` and ``late`` per record.

    A record is late when its window end plus grace is at or before the
    largest time among earlier records (smaller ``seq``) of the same
    partition: the partition's stream time had already closed the window.
    The running maximum is a bucketed scan, so a partition's history is
    spread over many tasks.  ``distinct_on`` drops redelivered copies
    inside the scan's shuffle.
    """
    scanned = max_before(df, [partition], [seq], F.col(time), "_stream_time",
                         offset_bucket(F.col(seq), span), distinct_on=distinct_on)
    win = F.window(F.col(time), size)
    deadline = win.end + F.make_dt_interval(secs=F.lit(grace_seconds))
    late = F.coalesce(deadline <= F.col("_stream_time"), F.lit(False))
    return (scanned.withColumn("window_start", win.start).withColumn("late", late)
                   .drop("_stream_time"))
