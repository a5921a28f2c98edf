"""Key-equal joins of streams and tables.

* ``interval_join``: pairs of records with equal keys and times at most a
  bound apart.  Time is bucketed by the bound and folded into the join key,
  so a hot key is split into one join group per time bucket rather than
  one cross product per key.
* ``as_of_join``: each event meets the table's state for its key as of the
  event's time (a stream-table join).  Built on the skew-safe scan: no
  future value leaks into an earlier event.
* ``table_join``: inner join of two current snapshots, and its changelog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import keyed_scan, time_bucket

_TB = "_time_bucket"


def interval_join(left: DataFrame, right: DataFrame, key: str,
                  left_time: str, right_time: str, within_seconds: int,
                  how: str = "inner") -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``key`` and times within the bound.

    Both ends of the bound are inclusive, at microsecond precision.  Each
    left row stays in its own time bucket and each right row is offered to
    its own and the two neighbouring ones, so every matching pair meets
    exactly once in a single join.  ``how`` is ``inner`` or ``left``; with
    ``left`` every unmatched left row appears once with null right columns.
    Column names of the two sides must differ except for ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    width = within_seconds * 1_000_000
    probes = left.withColumn(_TB, F.floor(F.unix_micros(F.col(left_time)) / width))
    near = F.floor(F.unix_micros(F.col(right_time)) / width)
    builds = right.withColumn(_TB, F.explode(F.sequence(near - 1, near + 1)))
    cond = ((probes[key] == builds[key]) & (probes[_TB] == builds[_TB])
            & (F.abs(F.unix_micros(probes[left_time])
                     - F.unix_micros(builds[right_time])) <= width))
    return probes.join(builds, cond, how).select(
        probes[key].alias(key), *[probes[c] for c in left.columns if c != key],
        *[builds[c] for c in right.columns if c != key])


def as_of_join(events: DataFrame, table_changes: DataFrame, key: str, time: str,
               seq: str, value: str, deleted: str, out: str,
               bucket_seconds: int = 60, drop_copies: bool = False) -> DataFrame:
    """Add ``out`` to each event: the table's ``value`` for its key as of its time.

    The table state as of time t is the change of the key with the latest
    time at or before t, ties broken by the larger ``seq``; a delete there
    (or no change at all) gives null.  Later changes never alter earlier
    events.  ``events`` and ``table_changes`` both carry ``key``, ``time``
    and ``seq``; the table also carries ``value`` and ``deleted``.
    ``bucket_seconds`` bounds one task's share of a key: a key holding a
    third of a large log still spreads over one task per minute.  With
    ``drop_copies`` exact redelivered copies on either side are dropped
    inside the scan's shuffle.
    """
    side_table, side_event = 0, 1
    tagged_table = table_changes.select(
        F.col(key), F.col(time), F.col(seq), F.lit(side_table).alias("_side"),
        F.struct(F.when(~F.col(deleted), F.col(value)).alias("v")).alias("_state"))
    event_cols = [c for c in events.columns if c not in (key, time, seq)]
    tagged_events = events.select(
        F.col(key), F.col(time), F.col(seq), F.lit(side_event).alias("_side"),
        F.lit(None).cast("struct<v:string>").alias("_state"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_event")) if event_cols else \
        events.select(F.col(key), F.col(time), F.col(seq), F.lit(side_event).alias("_side"),
                      F.lit(None).cast("struct<v:string>").alias("_state"))
    if event_cols:
        tagged_table = tagged_table.withColumn(
            "_event", F.lit(None).cast(tagged_events.schema["_event"].dataType))
    both = tagged_table.unionByName(tagged_events)
    scanned = keyed_scan(both, [key], [F.col(time), F.col("_side"), F.col(seq)],
                         F.col("_state"), "last", time_bucket(F.col(time), bucket_seconds),
                         "_asof", distinct_on=["_side", seq] if drop_copies else None)
    result = scanned.where(F.col("_side") == side_event).select(
        key, time, seq, *[F.col(f"_event.{c}").alias(c) for c in event_cols],
        F.col("_asof.v").alias(out))
    return result


def table_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of two snapshots on their keys."""
    return left.join(right, on=list(keys), how="inner")


def table_join_changes(left: DataFrame, right: DataFrame, key: str, time: str, seq: str,
                       value: str, deleted: str, bucket_seconds: int = 60) -> DataFrame:
    """Changelog of the inner join of two changelog tables.

    Changes of both sides are merged in time order (left first on equal
    times).  After each change the key's row is live when both sides hold
    a live value, giving ``left_value`` and ``right_value``; otherwise the
    change is a delete.  Each side's state is the change with the largest
    ``seq`` seen so far, so a late change never overrides a newer one and
    the last row per key equals the join of the two snapshots.
    """
    def tagged(df: DataFrame, side: int) -> DataFrame:
        state = F.struct(F.col(seq).alias("s"), F.col(deleted).alias("d"),
                         F.col(value).alias("v"))
        empty = F.lit(None).cast(df.select(state.alias("x")).schema["x"].dataType)
        return df.select(F.col(key), F.col(time), F.col(seq), F.lit(side).alias("_side"),
                         (state if side == 0 else empty).alias("_l"),
                         (state if side == 1 else empty).alias("_r"))
    both = tagged(left, 0).unionByName(tagged(right, 1))
    order = [F.col(time), F.col("_side"), F.col(seq)]
    bucket = time_bucket(F.col(time), bucket_seconds)
    with_left = keyed_scan(both, [key], order, F.col("_l"), "max", bucket, "_ls")
    with_both = keyed_scan(with_left, [key], order, F.col("_r"), "max", bucket, "_rs")
    live = (F.col("_ls").isNotNull() & F.col("_rs").isNotNull()
            & ~F.col("_ls.d") & ~F.col("_rs.d"))
    return with_both.select(
        key, time, F.when(F.col("_side") == 0, "left").otherwise("right").alias("side"),
        seq, (~F.coalesce(live, F.lit(False))).alias("deleted"),
        F.when(live, F.col("_ls.v")).alias("left_value"),
        F.when(live, F.col("_rs.v")).alias("right_value"))
