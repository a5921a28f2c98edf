"""Changelog tables: latest value per key, deletes, filters and regrouping.

A changelog is a DataFrame of changes with key columns, an ordering column
(``seq``, unique per key, e.g. the log offset) and a ``deleted`` flag for
tombstones.  Its snapshot has one row per live key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import last_before, offset_bucket, OFFSET_BUCKET

_LATEST = "_latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str,
                   columns: Sequence[str]) -> DataFrame:
    """The row with the largest ``seq`` per key, keeping ``columns``.

    Written as ``max(struct(seq, ...))`` so Spark aggregates partially
    before the shuffle: a hot key sends one row per map task, and
    redelivered copies collapse for free.
    """
    payload = [c for c in columns if c not in keys and c != seq]
    latest = F.max(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in payload]))
    return (df.groupBy(*keys).agg(latest.alias(_LATEST))
              .select(*keys, *[F.col(f"{_LATEST}.{c}").alias(c) for c in [seq] + payload]))


def snapshot(changelog: DataFrame, keys: Sequence[str], seq: str,
             columns: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Current state of a changelog: latest change per key, deletes applied.

    The latest change is chosen first and the delete test applied after,
    so a delete hides every older version of its key.  Null keys are
    dropped.
    """
    live = changelog
    for k in keys:
        live = live.where(F.col(k).isNotNull())
    cols = list(dict.fromkeys([*columns, deleted]))
    return (latest_per_key(live, keys, seq, cols)
            .where(~F.col(deleted)).drop(deleted))


def compact(changelog: DataFrame, keys: Sequence[str], seq: str,
            columns: Sequence[str]) -> DataFrame:
    """Log compaction: the latest change per key, tombstones kept."""
    live = changelog
    for k in keys:
        live = live.where(F.col(k).isNotNull())
    return latest_per_key(live, keys, seq, columns)


def as_of(changelog: DataFrame, keys: Sequence[str], time: str, seq: str,
          columns: Sequence[str], at: Column, deleted: str = "deleted") -> DataFrame:
    """The table as it stood at time ``at``.

    Changes after ``at`` are ignored; per key the change with the latest
    time wins, ties broken by the larger ``seq``.
    """
    upto = changelog.where(F.col(time) <= at)
    for k in keys:
        upto = upto.where(F.col(k).isNotNull())
    payload = [c for c in dict.fromkeys([*columns, deleted]) if c not in keys]
    latest = F.max(F.struct(F.col(time).alias("_t"), F.col(seq).alias("_s"),
                            *[F.col(c) for c in payload]))
    return (upto.groupBy(*keys).agg(latest.alias(_LATEST))
                .select(*keys, *[F.col(f"{_LATEST}.{c}").alias(c) for c in payload])
                .where(~F.col(deleted)).drop(deleted))


def with_previous(changelog: DataFrame, keys: Sequence[str], seq: str,
                  value: Column, out: str, span: int = OFFSET_BUCKET,
                  distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous change (skew-safe scan).

    ``value`` is wrapped in a struct so a null value still counts as the
    previous change.  ``distinct_on`` drops redelivered copies inside the
    scan's shuffle.
    """
    wrapped = F.struct(value.alias("v"))
    scanned = last_before(changelog, keys, [seq], wrapped, "_prev",
                          offset_bucket(F.col(seq), span), distinct_on=distinct_on)
    return scanned.withColumn(out, F.col("_prev.v")).drop("_prev")


def filter_changelog(changelog: DataFrame, predicate: Column,
                     columns: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Table filter on a changelog: a version that fails becomes a delete.

    A plain ``where`` would drop the failing version and leave the key's
    older, passing version alive; turning it into a tombstone removes the
    key, as a table filter must.  Deleted rows carry null fields.
    """
    passes = F.coalesce(predicate, F.lit(False)) & ~F.col(deleted)
    return changelog.select(
        *[c for c in changelog.columns if c not in columns and c != deleted],
        (~passes).alias(deleted),
        *[F.when(passes, F.col(c)).alias(c) for c in columns])


def map_live_values(changelog: DataFrame, mapped: dict[str, Column],
                    deleted: str = "deleted") -> DataFrame:
    """Map the values of live versions; deletes pass through unchanged."""
    return changelog.withColumns(
        {name: F.when(~F.col(deleted), expr) for name, expr in mapped.items()})


def group_count(table: DataFrame, group: Column, alias: str) -> DataFrame:
    """Rows per group of a snapshot (null groups left out)."""
    return (table.select(group.alias(alias)).where(F.col(alias).isNotNull())
                 .groupBy(alias).count())


def group_count_changes(changelog: DataFrame, keys: Sequence[str], seq: str,
                        group: Column, alias: str, deleted: str = "deleted",
                        span: int = OFFSET_BUCKET) -> DataFrame:
    """Count deltas of a regrouped table: (old group, −1) and (new group, +1).

    Each change retracts the key from the group of its previous live
    version and adds it to its new group.  Summing the deltas per group up
    to any point gives the counts at that point; the changes are the
    table's count changelog.
    """
    current = F.when(~F.col(deleted), group)
    prev = with_previous(changelog, keys, seq, current, "_old_group", span)
    retract = prev.select(F.col(seq), F.col("_old_group").alias(alias),
                          F.lit(-1).cast("bigint").alias("delta"))
    add = prev.select(F.col(seq), current.alias(alias),
                      F.lit(1).cast("bigint").alias("delta"))
    return retract.unionByName(add).where(F.col(alias).isNotNull())


def filter_not_changelog(changelog: DataFrame, predicate: Column,
                         columns: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Complement of :func:`filter_changelog`: versions that *match* become deletes."""
    return filter_changelog(changelog, ~F.coalesce(predicate, F.lit(False)), columns, deleted)
