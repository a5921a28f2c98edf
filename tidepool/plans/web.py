"""Page-view jobs over ``page_views``: windows, alerts, sessions, late data.

Windows are epoch-aligned on ``log_time`` (the request time); rows arrive
in ``log_offset`` order, so some come late within their ``log_partition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import scan, sketches, windows
from tidepool.sources.logs import read_records

TABLE = "page_views"
RATE_LIMIT = 10


def views(spark: SparkSession, tables_dir: str, *columns: str, where=None) -> DataFrame:
    """Distinct page views with the chosen columns."""
    return read_records(spark, tables_dir, TABLE, list(columns), where)


def address_minutes(df: DataFrame) -> DataFrame:
    """Requests per client address per one-minute window."""
    return windows.window_counts(df.where(F.col("remoteAddr").isNotNull()),
                                 "remoteAddr", "log_time", "1 minute")


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per address in one-minute tumbling windows."""
    return address_minutes(views(spark, tables_dir, "log_time", "remoteAddr",
                                 where=F.col("remoteAddr").isNotNull()))


def rate_alerts(df: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Address windows with more than ``limit`` requests."""
    return address_minutes(df).where(F.col("count") > limit)


def request_rate_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses making more than 10 requests in a minute."""
    return rate_alerts(views(spark, tables_dir, "log_time", "remoteAddr",
                             where=F.col("remoteAddr").isNotNull()))


def url_hops(df: DataFrame) -> DataFrame:
    """Views per URL in one-minute windows starting every 10 seconds."""
    return windows.window_counts(df.where(F.col("url").isNotNull()), "url", "log_time",
                                 "1 minute", "10 seconds")


def hopping_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hopping one-minute URL counts."""
    return url_hops(views(spark, tables_dir, "log_time", "url",
                          where=F.col("url").isNotNull()))


def sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-driven one-minute sliding URL counts."""
    df = views(spark, tables_dir, "log_time", "url", where=F.col("url").isNotNull())
    return windows.sliding_counts(df, "url", "log_time", 60_000)


def session_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per address in sessions closed by a minute of silence."""
    from tidepool.sources.logs import read_log
    df = read_log(spark, tables_dir, TABLE, ["log_offset", "log_time", "remoteAddr"],
                  where=F.col("remoteAddr").isNotNull())
    ms = df.withColumn("log_time", F.date_trunc("millisecond", F.col("log_time")))
    return windows.sessions(ms, "remoteAddr", "log_time", 60, record_id="log_offset")


def closed_url_minutes(df: DataFrame) -> DataFrame:
    """URL minute counts for windows closed by the input's latest time."""
    latest = df.select(F.max("log_time")).scalar()
    counts = windows.window_counts(df.where(F.col("url").isNotNull()), "url", "log_time",
                                   "1 minute")
    return windows.closed_windows(counts, latest)


def suppress_until_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-URL minute counts of closed windows only."""
    return closed_url_minutes(views(spark, tables_dir, "log_time", "url"))


def late_flags(df: DataFrame) -> DataFrame:
    """Each view with its window start and whether it arrived after the window closed.

    Redelivered copies in ``df`` are dropped inside the scan's shuffle.
    """
    return windows.flag_late(df, "log_partition", "log_offset", "log_time", "1 minute",
                             distinct_on=["log_offset"])


def raw_views(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Page views with the chosen columns, copies still present."""
    from tidepool.sources.logs import read_log
    return read_log(spark, tables_dir, TABLE, ["log_offset", *columns])


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views flagged late against their partition's stream time."""
    df = raw_views(spark, tables_dir, "log_partition", "log_time")
    return late_flags(df).select("log_offset", "log_partition", "log_time",
                                 "window_start", "late")


def on_time_counts(flagged: DataFrame) -> DataFrame:
    """URL minute counts without the late records."""
    kept = flagged.where(~F.col("late") & F.col("url").isNotNull())
    return windows.window_counts(kept, "url", "log_time", "1 minute")


def windowed_counts_drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL minute counts dropping records that arrived after their window closed."""
    df = raw_views(spark, tables_dir, "log_partition", "log_time", "url")
    return on_time_counts(late_flags(df))


def moves(df: DataFrame, gap_seconds: int = 60, bucket_seconds: int = 600) -> DataFrame:
    """Each page view with the one before it in the same session: one row per move.

    ``df (log_offset, log_time, remoteAddr, url)`` may hold copies. Views of an
    address at most ``gap_seconds`` apart share a session; equal times are
    ordered by offset. The earlier view may lie in another time bucket, so a
    busy address is spread over many tasks.
    """
    seen = (df.where(F.col("remoteAddr").isNotNull() & F.col("url").isNotNull())
              .select("log_offset", F.unix_millis("log_time").alias("t"), "remoteAddr", "url"))
    with_last = scan.last_before(seen, ["remoteAddr"], ["t", "log_offset"], F.struct("t", "url"), "earlier",
                                 F.floor(F.col("t") / (bucket_seconds * 1000)), distinct_on=["log_offset"])
    return (with_last.where(F.col("t") - F.col("earlier.t") <= gap_seconds * 1000)
            .select("remoteAddr", F.col("earlier.url").alias("from_url"), F.col("url").alias("to_url")))


def count_moves(df: DataFrame) -> DataFrame:
    """Moves and distinct visitors per pair of pages.

    Visitors are grouped first, so a pair that everyone takes is split by address.
    """
    return (df.groupBy("from_url", "to_url", "remoteAddr").agg(F.count("*").alias("n"))
              .groupBy("from_url", "to_url")
              .agg(F.sum("n").alias("moves"), F.count("*").alias("visitors")))


def navigation_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from one page to the next, and how many of them do."""
    return count_moves(moves(raw_views(spark, tables_dir, "log_time", "remoteAddr", "url")))


def hourly_visitors(df: DataFrame) -> DataFrame:
    """Estimated distinct addresses per URL per hour (HyperLogLog)."""
    w = F.window("log_time", "1 hour")
    return (df.where(F.col("url").isNotNull() & F.col("remoteAddr").isNotNull())
              .groupBy("url", w.alias("w"))
              .agg(sketches.distinct_estimate(F.col("remoteAddr")).alias("visitors"))
              .select("url", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "visitors"))


def distinct_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses per URL per hour, estimated."""
    return hourly_visitors(views(spark, tables_dir, "log_time", "url", "remoteAddr",
                                 where=F.col("url").isNotNull()
                                 & F.col("remoteAddr").isNotNull()))


def stamp_processing_time(df: DataFrame, column: str = "processing_time") -> DataFrame:
    """Stamp each record with the wall-clock time at which it is processed."""
    return df.withColumn(column, F.current_timestamp())


def assign_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-address minute counts on the processing-time axis instead of record time."""
    df = stamp_processing_time(views(spark, tables_dir, "remoteAddr",
                                     where=F.col("remoteAddr").isNotNull()))
    return windows.window_counts(df, "remoteAddr", "processing_time", "1 minute")


# Reference SQL (DuckDB) stating what the jobs above return; windows are
# computed with epoch arithmetic on microseconds.
_VIEWS = "(SELECT DISTINCT * FROM page_views)"

ADDRESS_MINUTE_COUNTS_SQL = f"""
SELECT remoteAddr, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS count
FROM (SELECT remoteAddr, (epoch_us(log_time) // 60000000) * 60000000 AS ws
      FROM {_VIEWS} WHERE remoteAddr IS NOT NULL) GROUP BY remoteAddr, ws
"""

RATE_ALERTS_SQL = f"SELECT * FROM ({ADDRESS_MINUTE_COUNTS_SQL}) WHERE count > 10"

HOPPING_URL_COUNTS_SQL = f"""
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS count
FROM (SELECT url, (epoch_us(log_time) // 10000000) * 10000000 - k * 10000000 AS ws
      FROM {_VIEWS}, range(0, 6) r(k) WHERE url IS NOT NULL) GROUP BY url, ws
"""

SLIDING_URL_COUNTS_SQL = f"""
WITH v AS (SELECT url, epoch_us(log_time) // 1000 AS t FROM {_VIEWS} WHERE url IS NOT NULL),
e AS (SELECT DISTINCT url, t AS e FROM v UNION SELECT DISTINCT url, t + 60001 AS e FROM v)
SELECT e.url, make_timestamp((e.e - 60000) * 1000) AS window_start,
       make_timestamp(e.e * 1000) AS window_end, count(*) AS count
FROM e JOIN v ON v.url = e.url AND v.t BETWEEN e.e - 60000 AND e.e
GROUP BY e.url, e.e
"""

ADDRESS_SESSIONS_SQL = f"""
WITH v AS (SELECT remoteAddr, epoch_us(log_time) // 1000 AS t FROM {_VIEWS} WHERE remoteAddr IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY remoteAddr ORDER BY t) <= 60000
                     THEN 0 ELSE 1 END AS starts FROM v),
s AS (SELECT *, sum(starts) OVER (PARTITION BY remoteAddr ORDER BY t
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT remoteAddr, make_timestamp(min(t) * 1000) AS session_start,
       make_timestamp(max(t) * 1000) AS session_end, count(*) AS count
FROM s GROUP BY remoteAddr, sid
"""

CLOSED_URL_MINUTES_SQL = f"""
WITH v AS {_VIEWS}
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS count
FROM (SELECT url, (epoch_us(log_time) // 60000000) * 60000000 AS ws FROM v WHERE url IS NOT NULL)
GROUP BY url, ws
HAVING ws + 60000000 <= (SELECT epoch_us(max(log_time)) FROM v)
"""

_LATE_SQL = f"""
WITH v AS {_VIEWS},
f AS (SELECT *, (epoch_us(log_time) // 60000000) * 60000000 AS ws,
             max(epoch_us(log_time)) OVER (PARTITION BY log_partition ORDER BY log_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM v),
l AS (SELECT *, coalesce(ws + 60000000 <= seen, false) AS late FROM f)
"""

LATE_VIEWS_SQL = _LATE_SQL + """
SELECT log_offset, log_partition, log_time, make_timestamp(ws) AS window_start, late FROM l
"""

ON_TIME_URL_MINUTES_SQL = _LATE_SQL + """
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS count
FROM l WHERE NOT late AND url IS NOT NULL GROUP BY url, ws
"""

NAVIGATION_SQL = """
with seen as (
  select distinct log_offset, epoch_us(log_time) // 1000 as t, remoteAddr, url
  from page_views where remoteAddr is not null and url is not null),
steps as (
  select remoteAddr, url as to_url, t - lag(t) over w as gap, lag(url) over w as from_url
  from seen window w as (partition by remoteAddr order by t, log_offset))
select from_url, to_url, count(*) as moves, count(distinct remoteAddr) as visitors
from steps where gap <= 60000 group by from_url, to_url
"""
