"""Skew-safe running values per key (prefix scans).

A running total, running count, running maximum or "latest value so far"
per key is a window over all earlier rows of the key.  Done directly, the
window puts every row of a key into one task, so one hot key (a third of a
log) becomes one giant task.  These operators split each key's history
into *buckets* of its ordering (ranges of log offsets or of time) and scan
in two levels:

1. inside each (key, bucket) a window gives the local prefix;
2. each (key, bucket) is summarised to one row, and a window over those
   small rows gives the carry of all earlier buckets of the key;
3. the carry is joined back on (key, bucket) and combined with the local
   prefix.

Every task holds at most one bucket of one key, the summary table has one
row per (key, bucket), and the big side is shuffled once.  The bucket must
be non-decreasing along the ordering within a key.  Rows with a null key
are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width in log offsets: bounds one task's share of a hot key.
OFFSET_BUCKET = 1 << 20
_B = "_scan_bucket"
_V = "_scan_value"
_L = "_scan_local"
_T = "_scan_total"
_C = "_scan_carry"


def offset_bucket(offset: Column, span: int = OFFSET_BUCKET) -> Column:
    """Bucket of a log offset: consecutive ranges of ``span`` offsets."""
    return F.floor(offset / F.lit(span)).cast("bigint")


def time_bucket(ts: Column, span_seconds: int) -> Column:
    """Bucket of a timestamp: consecutive, epoch-aligned ranges of time."""
    return F.floor(F.unix_micros(ts) / F.lit(span_seconds * 1_000_000)).cast("bigint")


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _local(kind: str, frame) -> Column:
    if kind == "sum":
        return F.sum(_V).over(frame)
    if kind == "max":
        return F.max(_V).over(frame)
    if kind == "last":
        return F.last(_V, ignorenulls=True).over(frame)
    raise ValueError(f"unknown scan kind {kind!r}")


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               value: Column, kind: str, bucket: Column, out: str,
               inclusive: bool = True,
               distinct_on: Sequence[str] | None = None,
               partitions: int | None = None) -> DataFrame:
    """Add column ``out``: the running ``kind`` of ``value`` per key along ``order``.

    ``kind`` is ``sum``, ``max`` or ``last`` (latest non-null value).  With
    ``inclusive=False`` the current row is left out (strictly earlier rows).
    ``distinct_on`` drops redelivered copies inside the same shuffle; copies
    must be exact, so they share key and bucket.  ``partitions`` sets the
    number of shuffle partitions, for rows so alike that they compress to
    few bytes: Spark joins partitions by bytes, and tasks hold rows.
    """
    keys = list(keys)
    order_cols = _order_cols(order)
    parts = keys + [_B]
    base = df.withColumn(_B, bucket).withColumn(_V, value)
    # Rows without a key have no history to scan.  Stating the filter here
    # also keeps both uses of the shuffle below identical (Spark would infer
    # it for the totals side only), so the totals can reuse the shuffle.
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    staged = base.repartition(partitions, *parts) if partitions else base.repartition(*parts)
    if distinct_on:
        # Copies are exact, so grouping on every column equals grouping on
        # the record id; it stays a hash aggregate and needs no new shuffle.
        missing = [c for c in distinct_on if c not in staged.columns]
        if missing:
            raise ValueError(f"record id columns {missing} are missing")
        staged = staged.distinct()

    end = Window.currentRow if inclusive else -1
    frame = (Window.partitionBy(*parts).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, end))
    with_local = staged.withColumn(_L, _local(kind, frame))

    if kind == "sum":
        total = F.sum(_V)
    elif kind == "max":
        total = F.max(_V)
    else:
        total = F.max_by(F.col(_V), F.when(F.col(_V).isNotNull(), F.struct(*order_cols)))
    # A sum over de-duplicated rows reads the shuffled rows (and reuses that
    # shuffle); other totals ignore copies, so they aggregate the input
    # directly and Spark combines them per task before a small shuffle.
    source = staged if (kind == "sum" and distinct_on) else base
    totals = source.groupBy(*parts).agg(total.alias(_T))
    before = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    if kind == "sum":
        carry = F.sum(_T).over(before)
    elif kind == "max":
        carry = F.max(_T).over(before)
    else:
        carry = F.last(_T, ignorenulls=True).over(before)
    carries = totals.select(*parts, carry.alias(_C)).where(F.col(_C).isNotNull())

    joined = with_local.join(carries, on=parts, how="left")
    if kind == "sum":
        result = F.coalesce(F.col(_C), F.lit(0)) + F.coalesce(F.col(_L), F.lit(0))
        if not inclusive:
            result = F.when(F.col(_C).isNotNull() | F.col(_L).isNotNull(), result)
    elif kind == "max":
        result = F.greatest(F.col(_C), F.col(_L))
    else:
        result = F.coalesce(F.col(_L), F.col(_C))
    return joined.withColumn(out, result).drop(_B, _V, _L, _C)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                value: Column, out: str, bucket: Column,
                distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Per-key cumulative sum of ``value`` up to and including each row."""
    return keyed_scan(df, keys, order, value, "sum", bucket, out,
                      distinct_on=distinct_on)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  out: str, bucket: Column,
                  distinct_on: Sequence[str] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Per-key occurrence number 1, 2, 3, … along ``order``."""
    return keyed_scan(df, keys, order, F.lit(1).cast("bigint"), "sum", bucket, out,
                      distinct_on=distinct_on, partitions=partitions)


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               value: Column, out: str, bucket: Column,
               distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Per-key maximum of ``value`` over strictly earlier rows (null if none)."""
    return keyed_scan(df, keys, order, value, "max", bucket, out,
                      inclusive=False, distinct_on=distinct_on)


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                value: Column, out: str, bucket: Column, inclusive: bool = False,
                distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Per-key latest non-null ``value`` among earlier rows (or up to this one)."""
    return keyed_scan(df, keys, order, value, "last", bucket, out,
                      inclusive=inclusive, distinct_on=distinct_on)
