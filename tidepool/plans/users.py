"""User name and address jobs: tables, joins and changelog views.

``name_updates`` and ``address_updates`` are changelogs keyed by
``userKey``; a null ``value`` deletes the key.  As streams, their rows are
events.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import or_null_text
from tidepool.operators import joins, tables
from tidepool.sources.logs import read_log, read_records

NAMES = "name_updates"
ADDRESSES = "address_updates"
JOIN_WITHIN_SECONDS = 60
MISSING_ADDRESS = "N/A"
DEFAULT_AS_OF = datetime(2026, 3, 4, tzinfo=timezone.utc)


def updates(spark: SparkSession, tables_dir: str, name: str,
            distinct: bool = True) -> DataFrame:
    """A user changelog with ``deleted``; null keys dropped."""
    reader = read_records if distinct else read_log
    df = reader(spark, tables_dir, name, ["log_offset", "log_time", "userKey", "value"],
                where=F.col("userKey").isNotNull())
    return df.withColumn("deleted", F.col("value").isNull())


def stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-name stream read as a table of upserts and deletes."""
    cl = updates(spark, tables_dir, NAMES, distinct=False)
    snap = tables.snapshot(cl, ["userKey"], "log_offset", ["userKey", "value", "log_offset"])
    return snap.select("userKey", "value", "log_offset")


def changes_with_old_value(cl: DataFrame, distinct_on: list[str] | None = None) -> DataFrame:
    """Every change with the value it replaced (null after none or a delete)."""
    prev = tables.with_previous(cl, ["userKey"], "log_offset", F.col("value"), "old_value",
                                distinct_on=distinct_on)
    return prev.select("userKey", "log_offset", "value", "old_value", "deleted")


def table_to_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the address table, deletes included."""
    return changes_with_old_value(updates(spark, tables_dir, ADDRESSES, distinct=False),
                                  distinct_on=["log_offset"])


def changelog_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address log compacted to the last change per key, tombstones kept."""
    cl = updates(spark, tables_dir, ADDRESSES, distinct=False)
    out = tables.compact(cl, ["userKey"], "log_offset",
                         ["userKey", "log_offset", "log_time", "value", "deleted"])
    return out.select("userKey", "log_offset", "log_time", "value", "deleted")


def address_table_as_of(spark: SparkSession, tables_dir: str,
                        at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The address table as it stood at ``at``."""
    cl = updates(spark, tables_dir, ADDRESSES, distinct=False)
    out = tables.as_of(cl, ["userKey"], "log_time", "log_offset",
                       ["value", "log_time", "log_offset"], F.lit(at))
    return out.select("userKey", "value", "log_time", "log_offset")


def live_events(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Records with a key and a value (events taking part in joins)."""
    return read_records(spark, tables_dir, name, ["log_offset", "log_time", "userKey", "value"],
                        where=F.col("userKey").isNotNull() & F.col("value").isNotNull())


def pair_changes(names: DataFrame, addresses: DataFrame, how: str = "inner",
                 within_seconds: int = JOIN_WITHIN_SECONDS) -> DataFrame:
    """Name and address changes of one user within the bound of each other."""
    left = names.select("userKey", F.col("log_offset").alias("left_offset"),
                        F.col("log_time").alias("left_time"), F.col("value").alias("name"))
    right = addresses.select("userKey", F.col("log_offset").alias("right_offset"),
                             F.col("log_time").alias("right_time"),
                             F.col("value").alias("address"))
    pairs = joins.interval_join(left, right, "userKey", "left_time", "right_time",
                                within_seconds, how=how)
    value = F.concat(F.col("name"), F.lit(" "), or_null_text(F.col("address")))
    return pairs.select("userKey", "left_offset", "right_offset", value.alias("value"))


def interval_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and address changes within one minute of each other."""
    return pair_changes(live_events(spark, tables_dir, NAMES),
                        live_events(spark, tables_dir, ADDRESSES))


def interval_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the inner join, plus names without any partner."""
    return pair_changes(live_events(spark, tables_dir, NAMES),
                        live_events(spark, tables_dir, ADDRESSES), how="left")


def enrich_names(names: DataFrame, addresses: DataFrame, keep_missing: bool,
                 drop_copies: bool = False) -> DataFrame:
    """Each name event with the user's address as of the event's time."""
    events = names.select("userKey", "log_time", "log_offset", F.col("value").alias("name"))
    joined = joins.as_of_join(events, addresses, "userKey", "log_time", "log_offset",
                              "value", "deleted", "address", drop_copies=drop_copies)
    if keep_missing:
        joined = joined.withColumn("address", F.coalesce("address", F.lit(MISSING_ADDRESS)))
    else:
        joined = joined.where(F.col("address").isNotNull())
    value = F.concat(F.col("name"), F.lit(" come from "), F.col("address"))
    return joined.select("userKey", "log_offset", value.alias("value"))


def raw_live_events(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Records with a key and a value, copies still present."""
    return read_log(spark, tables_dir, name, ["log_offset", "log_time", "userKey", "value"],
                    where=F.col("userKey").isNotNull() & F.col("value").isNotNull())


def stream_table_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name events enriched with the address as of each event."""
    return enrich_names(raw_live_events(spark, tables_dir, NAMES),
                        updates(spark, tables_dir, ADDRESSES, distinct=False),
                        keep_missing=False, drop_copies=True)


def stream_table_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name event with the address as of the event, or N/A."""
    return enrich_names(raw_live_events(spark, tables_dir, NAMES),
                        updates(spark, tables_dir, ADDRESSES, distinct=False),
                        keep_missing=True, drop_copies=True)


def table_table_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users live in both the name and the address table."""
    def current(name: str, alias: str) -> DataFrame:
        cl = updates(spark, tables_dir, name, distinct=False)
        snap = tables.snapshot(cl, ["userKey"], "log_offset", ["userKey", "value"])
        return snap.select("userKey", F.col("value").alias(alias))
    joined = joins.table_join(current(NAMES, "name"), current(ADDRESSES, "address"),
                              ["userKey"])
    return joined.select("userKey", F.concat("name", F.lit(" come from "), "address")
                         .alias("value"))


# Reference SQL (DuckDB) stating what the jobs above return.
NAME_TABLE_SQL = """
SELECT userKey, value, log_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY userKey ORDER BY log_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM name_updates WHERE userKey IS NOT NULL))
WHERE rn = 1 AND value IS NOT NULL
"""

ADDRESS_CHANGES_SQL = """
SELECT userKey, log_offset, value,
       lag(value) OVER (PARTITION BY userKey ORDER BY log_offset) AS old_value,
       value IS NULL AS deleted
FROM (SELECT DISTINCT * FROM address_updates WHERE userKey IS NOT NULL)
"""

ADDRESS_COMPACTION_SQL = """
SELECT userKey, log_offset, log_time, value, value IS NULL AS deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY userKey ORDER BY log_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM address_updates WHERE userKey IS NOT NULL)) WHERE rn = 1
"""

ADDRESSES_AS_OF_SQL = """
SELECT userKey, value, log_time, log_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY userKey ORDER BY log_time DESC, log_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM address_updates WHERE userKey IS NOT NULL
        AND log_time <= TIMESTAMPTZ '2026-03-04 00:00:00+00'))
WHERE rn = 1 AND value IS NOT NULL
"""

_LIVE_SQL = "(SELECT DISTINCT * FROM {t} WHERE userKey IS NOT NULL AND value IS NOT NULL)"

NAME_ADDRESS_PAIRS_SQL = f"""
SELECT n.userKey, n.log_offset AS left_offset, a.log_offset AS right_offset,
       n.value || ' ' || a.value AS value
FROM {_LIVE_SQL.format(t='name_updates')} n JOIN {_LIVE_SQL.format(t='address_updates')} a
  ON n.userKey = a.userKey
 AND abs(epoch_us(n.log_time) - epoch_us(a.log_time)) <= 60000000
"""

NAME_ADDRESS_LEFT_PAIRS_SQL = f"""
SELECT n.userKey, n.log_offset AS left_offset, a.log_offset AS right_offset,
       n.value || ' ' || coalesce(a.value, 'null') AS value
FROM {_LIVE_SQL.format(t='name_updates')} n LEFT JOIN {_LIVE_SQL.format(t='address_updates')} a
  ON n.userKey = a.userKey
 AND abs(epoch_us(n.log_time) - epoch_us(a.log_time)) <= 60000000
"""

_ASOF_SQL = f"""
WITH n AS {_LIVE_SQL.format(t='name_updates')},
a AS (SELECT DISTINCT * FROM address_updates WHERE userKey IS NOT NULL),
j AS (SELECT n.userKey, n.log_offset, n.value AS name, (
        SELECT a.value FROM a WHERE a.userKey = n.userKey AND a.log_time <= n.log_time
        ORDER BY a.log_time DESC, a.log_offset DESC LIMIT 1) AS address
      FROM n)
"""

NAMES_WITH_ADDRESS_SQL = _ASOF_SQL + """
SELECT userKey, log_offset, name || ' come from ' || address AS value
FROM j WHERE address IS NOT NULL
"""

NAMES_WITH_ADDRESS_OR_NA_SQL = _ASOF_SQL + """
SELECT userKey, log_offset, name || ' come from ' || coalesce(address, 'N/A') AS value FROM j
"""

CURRENT_NAME_ADDRESS_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userKey
                                                       ORDER BY log_offset DESC) AS rn
                          FROM name_updates WHERE userKey IS NOT NULL)
           WHERE rn = 1 AND value IS NOT NULL),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userKey
                                                  ORDER BY log_offset DESC) AS rn
                     FROM address_updates WHERE userKey IS NOT NULL)
      WHERE rn = 1 AND value IS NOT NULL)
SELECT n.userKey, n.value || ' come from ' || a.value AS value
FROM n JOIN a ON n.userKey = a.userKey
"""


def join_changes(names: DataFrame, addresses: DataFrame) -> DataFrame:
    """Changelog of the name-address table join: upserts and deletes per change."""
    changes = joins.table_join_changes(names, addresses, "userKey", "log_time", "log_offset",
                                       "value", "deleted")
    value = F.concat(F.col("left_value"), F.lit(" come from "), F.col("right_value"))
    return changes.select("userKey", "log_time", "side", "log_offset", "deleted",
                          value.alias("value"))


def name_address_join_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the joined name-address table, deletes included.

    A change on either side updates the joined row; a delete on either side,
    or a side not yet present, makes the change a delete.  The last change
    per user equals ``table_table_join``.
    """
    return join_changes(updates(spark, tables_dir, NAMES), updates(spark, tables_dir, ADDRESSES))
