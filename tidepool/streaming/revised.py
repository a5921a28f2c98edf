"""Streaming jobs in time whose results late records still revise.

Each micro-batch stores its new records in a history, split by day of record
time, and computes the results they touch anew from the records around them.
So a record counts however late it arrives, no state is held in memory, and a
batch of punctual records reads little more than the latest minutes. Results
are given out once the stream's time has passed them; later revisions replace
them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidepool.operators import scan, windows
from tidepool.plans import text, users, web
from tidepool.schemas import RECORD_ID, TABLES
from tidepool.streaming.sinks import KeyedTable

GAP_SECONDS = 60
# Records that one task sorts and stores; larger micro-batches get more tasks.
TASK_RECORDS = 100_000


def seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


class History:
    """The records a job has taken in, each once, by micro-batch and day of record time."""

    def __init__(self, path: str, table: str):
        self.path, self.ids, self.schema = path, RECORD_ID[table], TABLES[table]

    def stored(self, spark: SparkSession, upto: int) -> DataFrame:
        """Records of the micro-batches up to ``upto``, with their ``day``."""
        schema = f"{self.schema}, batch bigint, day date"
        try:
            found = spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            found = spark.createDataFrame([], schema)
        return found.where(F.col("batch") <= upto)

    def extend(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the records of a micro-batch that are new, and return them.

        A copy has the same time as its original, so only the days of the
        batch are searched. A replayed batch overwrites its own folder.
        """
        spark, keys = batch.sparkSession, ["day", *self.ids]
        rows = batch.withColumn("day", F.to_date("log_time"))
        sizes = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
        days, parts = list(sizes), 1 + sum(sizes.values()) // TASK_RECORDS
        rows = rows.repartition(parts, *keys).dropDuplicates(keys)
        known = self.stored(spark, batch_id - 1).where(F.col("day").isin(days))
        (rows.join(known.select(*keys), keys, "left_anti")
             .write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/batch={batch_id}"))
        return self.stored(spark, batch_id).where(F.col("batch") == batch_id).drop("batch", "day")

    def around(self, rows: DataFrame, upto: int, within: int | None) -> DataFrame:
        """Stored records at most ``within`` seconds (less than a day) from any of ``rows``, and others.

        Without ``within``, all from the earliest of ``rows`` on.
        """
        edge = seconds(within or 0)
        times = rows.select((F.col("log_time") - edge).alias("low"), (F.col("log_time") + edge).alias("high"))
        low, high, days = times.agg(
            F.min("low"), F.max("high"),
            F.array_union(F.collect_set(F.to_date("low")), F.collect_set(F.to_date("high")))).first()
        found = self.stored(rows.sparkSession, upto)
        if within is None:
            near = (F.col("day") >= F.to_date(F.lit(low))) & (F.col("log_time") >= F.lit(low))
        else:
            near = F.col("day").isin(days) & F.col("log_time").between(F.lit(low), F.lit(high))
        return found.where(near).drop("batch", "day")

    def latest(self, spark: SparkSession) -> datetime | None:
        """The stream's time: the latest record time."""
        rows = self.stored(spark, 2**62)
        last = rows.agg(F.max("day")).first()[0]
        return rows.where(F.col("day") == F.lit(last)).agg(F.max("log_time")).first()[0]


class RevisedResults:
    """Results by key, with the histories they come from.

    Rows carry ``due``, the time from which they are given out (null: at
    once), and ``void``, true where a revision has taken a result back.
    """

    def __init__(self, path: str, keys: Sequence[str], tables: Sequence[str]):
        self.results = KeyedTable(f"{path}/results", keys)
        self.histories = {table: History(f"{path}/{table}", table) for table in tables}

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Results that are due by the time of every input stream."""
        found = self.results.read(spark)
        times = [h.latest(spark) for h in self.histories.values()]
        if found is None or None in times:
            return found if found is None else found.where("due is null and not void").drop("due", "void")
        due = F.col("due").isNull() | (F.col("due") <= F.lit(min(times)))
        return found.where(due & ~F.col("void")).drop("due", "void")

    def start(self, streams: Sequence[DataFrame], revise: Callable[..., DataFrame], checkpoint: str,
              trigger_once: bool = True):
        """Start a query that upserts ``revise(batch_id, *new records of each stream)``."""
        tagged = [s.withColumn("_table", F.lit(t)) for t, s in zip(self.histories, streams, strict=True)]

        def run(batch: DataFrame, batch_id: int) -> None:
            new = [h.extend(batch.where(F.col("_table") == t).drop("_table"), batch_id)
                   for t, h in self.histories.items()]
            rows = revise(batch_id, *new)
            missing = {"void": F.lit(False)} if "void" not in rows.columns else {}
            self.results(rows.withColumns(missing), batch_id)

        writer = (reduce(DataFrame.unionByName, tagged).writeStream.foreachBatch(run)
                  .option("checkpointLocation", checkpoint))
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def _window_counts(stream: DataFrame, out: RevisedResults, count: Callable[[DataFrame], DataFrame],
                   size: int, checkpoint: str, trigger_once: bool):
    """Count the windows anew that hold a new record."""
    (history,), keys = out.histories.values(), out.results.keys

    def revise(batch_id: int, new: DataFrame) -> DataFrame:
        counts = count(history.around(new, batch_id, size))
        return (counts.join(count(new).select(*keys), keys, "left_semi")
                      .withColumn("due", F.col("window_end")))

    return out.start([stream], revise, checkpoint, trigger_once)


def url_hopping_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["url", "window_start"], ["page_views"])


def url_hopping_counts(views: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Views per URL in one-minute windows starting every 10 seconds."""
    return _window_counts(views, url_hopping_results(path), web.url_hops, 60, checkpoint, trigger_once)


def address_minute_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["remoteAddr", "window_start"], ["page_views"])


def address_minutes(views: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Requests per address and minute."""
    return _window_counts(views, address_minute_results(path), web.address_minutes, 60, checkpoint, trigger_once)


def windowed_word_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["window_start", "word"], ["text_lines"])


def windowed_words(lines: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Exact-case word counts per 10 seconds."""
    def count(rows: DataFrame) -> DataFrame:
        return text.windowed_counts(rows.where(F.col("line").isNotNull()), "10 seconds")
    return _window_counts(lines, windowed_word_results(path), count, 10, checkpoint, trigger_once)


def url_sliding_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["url", "window_end"], ["page_views"])


def url_sliding_counts(views: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Data-driven one-minute sliding windows of each URL.

    A record at t alters windows that end from t to a minute and a
    millisecond later; all windows ending in those clock minutes are counted.
    """
    out = url_sliding_results(path)
    (history,) = out.histories.values()

    def minute(t: Column) -> Column:
        return F.floor(t / 60_000)

    def revise(batch_id: int, new: DataFrame) -> DataFrame:
        t = F.unix_millis("log_time")
        touched = new.select("url", F.explode(F.sequence(minute(t), minute(t + 60_001))).alias("_minute")).distinct()
        near = history.around(new, batch_id, 180).where(F.col("url").isNotNull())
        counts = windows.sliding_counts(near, "url", "log_time", 60_000)
        return (counts.withColumn("_minute", minute(F.unix_millis("window_end")))
                      .join(touched, ["url", "_minute"], "left_semi").drop("_minute")
                      .withColumn("due", F.col("window_end")))

    return out.start([views], revise, checkpoint, trigger_once)


def address_session_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["remoteAddr", "session_start"], ["page_views"])


def merged_sessions(fresh: DataFrame, stored: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Sessions of new records joined with the stored ones they reach.

    Returns the joined sessions, and stored ones that became part of an
    earlier start as ``void``. Stored sessions that nothing reaches are left out.
    """
    both = fresh.withColumn("new", F.lit(True)).unionByName(stored.withColumn("new", F.lit(False)))
    day = scan.time_bucket(F.col("session_start"), 86_400)
    order = ["session_start", "new"]
    reached = scan.keyed_scan(both, ["remoteAddr"], order, F.col("session_end"), "max", day, "reach", inclusive=False)
    begins = F.col("reach").isNull() | (F.col("session_start") > F.col("reach") + seconds(gap))
    placed = scan.keyed_scan(reached, ["remoteAddr"], order, F.when(begins, F.col("session_start")), "max", day, "first")
    joined = (placed.groupBy("remoteAddr", F.col("first").alias("session_start"))
              .agg(F.max("session_end").alias("session_end"), F.sum("count").alias("count"), F.max("new").alias("new"))
              .where("new").drop("new").withColumn("void", F.lit(False)))
    gone = placed.where("not new and session_start > first").select(
        "remoteAddr", "session_start", "session_end", "count", F.lit(True).alias("void"))
    return joined.unionByName(gone)


def address_sessions(views: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Visits per address in sessions closed by a minute of silence.

    A late record may lengthen a session or join two of them into one.
    """
    out = address_session_results(path)
    fields = ["remoteAddr", "session_start", "session_end", "count"]

    def revise(batch_id: int, new: DataFrame) -> DataFrame:
        ms = new.withColumn("log_time", F.date_trunc("millisecond", "log_time"))
        fresh = windows.sessions(ms, "remoteAddr", "log_time", GAP_SECONDS).select(*fields)
        stored = out.results.read(new.sparkSession, before=batch_id)
        if stored is None:
            found = fresh.withColumn("void", F.lit(False))
        else:
            low, high = ms.agg(F.min("log_time"), F.max("log_time")).first()
            near = stored.where(~F.col("void") & (F.col("session_end") >= F.lit(low) - seconds(GAP_SECONDS))
                                & (F.col("session_start") <= F.lit(high) + seconds(GAP_SECONDS)))
            found = merged_sessions(fresh, near.join(fresh.select("remoteAddr"), "remoteAddr", "left_semi")
                                    .select(*fields))
        return found.withColumn("due", F.col("session_end") + seconds(GAP_SECONDS))

    return out.start([views], revise, checkpoint, trigger_once)


def _live(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("userKey").isNotNull() & F.col("value").isNotNull())


def name_address_pair_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["left_offset", "right_offset"], [users.NAMES, users.ADDRESSES])


def name_address_pairs(names: DataFrame, addresses: DataFrame, path: str, checkpoint: str,
                       how: str = "inner", trigger_once: bool = True):
    """Name and address changes of one user within a minute of each other.

    With ``how="left"`` a name without a partner is given out a minute later,
    and taken back if a partner still arrives.
    """
    out = name_address_pair_results(path)
    known_names, known_addresses = out.histories.values()
    within = users.JOIN_WITHIN_SECONDS

    def revise(batch_id: int, new_names: DataFrame, new_addresses: DataFrame) -> DataFrame:
        bucket = scan.time_bucket(F.col("log_time"), within)
        close = new_addresses.select("userKey", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_near")).distinct()
        met = (known_names.around(new_addresses, batch_id, within).withColumn("_near", bucket)
               .join(close, ["userKey", "_near"], "left_semi").drop("_near"))
        touched = _live(new_names.unionByName(met).distinct())
        partners = _live(known_addresses.around(touched, batch_id, within))
        times = touched.select(F.col("log_offset").alias("left_offset"), "log_time")
        found = (users.pair_changes(touched, partners, how).join(times, "left_offset")
                 .withColumn("due", F.when(F.col("right_offset").isNull(), F.col("log_time") + seconds(within)))
                 .withColumn("void", F.lit(False)).drop("log_time"))
        if how == "inner":
            return found
        taken_back = found.where("right_offset is not null").select("left_offset", "userKey").distinct().withColumns(
            {"right_offset": F.lit(None).cast("bigint"), "value": F.lit(None).cast("string"),
             "due": F.lit(None).cast("timestamp"), "void": F.lit(True)})
        return found.unionByName(taken_back)

    return out.start([names, addresses], revise, checkpoint, trigger_once)


def _of_users(history: History, chosen: DataFrame, batch_id: int) -> DataFrame:
    """The whole changelog of the chosen users."""
    rows = history.stored(chosen.sparkSession, batch_id).drop("batch", "day")
    return (rows.join(chosen.select("userKey"), "userKey", "left_semi")
                .withColumn("deleted", F.col("value").isNull()))


def enriched_name_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["log_offset"], [users.NAMES, users.ADDRESSES])


def names_with_address(names: DataFrame, addresses: DataFrame, path: str, checkpoint: str,
                       trigger_once: bool = True):
    """Name events with the user's address as of each event, or N/A.

    An event is held back until both streams have reached its time. A late
    address change revises the user's events from its time on.
    """
    out = enriched_name_results(path)
    known_names, known_addresses = out.histories.values()

    def revise(batch_id: int, new_names: DataFrame, new_addresses: DataFrame) -> DataFrame:
        since = new_addresses.groupBy("userKey").agg(F.min("log_time").alias("_since"))
        later = (known_names.around(new_addresses, batch_id, None).join(since, "userKey")
                 .where("log_time >= _since").drop("_since"))
        touched = _live(new_names.unionByName(later).distinct())
        found = users.enrich_names(touched, _of_users(known_addresses, touched, batch_id), keep_missing=True)
        return found.join(touched.select("log_offset", F.col("log_time").alias("due")), "log_offset")

    return out.start([names, addresses], revise, checkpoint, trigger_once)


def name_address_change_results(path: str) -> RevisedResults:
    return RevisedResults(path, ["side", "log_offset"], [users.NAMES, users.ADDRESSES])


def name_address_join_changes(names: DataFrame, addresses: DataFrame, path: str, checkpoint: str,
                              trigger_once: bool = True):
    """Changelog of the name-address table join.

    A late change revises the user's changes from its time on.
    """
    out = name_address_change_results(path)
    known_names, known_addresses = out.histories.values()

    def revise(batch_id: int, new_names: DataFrame, new_addresses: DataFrame) -> DataFrame:
        since = (new_names.unionByName(new_addresses).where(F.col("userKey").isNotNull())
                 .groupBy("userKey").agg(F.min("log_time").alias("_since")))
        changes = users.join_changes(_of_users(known_names, since, batch_id), _of_users(known_addresses, since, batch_id))
        return (changes.join(since, "userKey").where("log_time >= _since").drop("_since")
                       .withColumn("due", F.col("log_time")))

    return out.start([names, addresses], revise, checkpoint, trigger_once)


class ArrivalAlerts:
    """Page views stamped with their arrival, and alerts by arrival minute, below ``path``."""

    def __init__(self, path: str):
        self.path = path
        self.history = History(f"{path}/page_views", "page_views")
        self.alerts = KeyedTable(f"{path}/alerts", ["remoteAddr", "window_start"])

    def stamps(self, spark: SparkSession) -> DataFrame:
        schema = "arrival_time timestamp, batch bigint"
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/stamps")
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def stamp(self, spark: SparkSession, batch_id: int) -> None:
        """Note when a micro-batch was first taken in; a replay keeps the time noted then."""
        stamps = self.stamps(spark)
        if stamps.where(F.col("batch") == batch_id).isEmpty():
            now, last = datetime.now(timezone.utc), stamps.agg(F.unix_micros(F.max("arrival_time"))).first()[0]
            if last is not None:
                now = max(now, datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=last))
            (spark.createDataFrame([(now,)], "arrival_time timestamp").coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/stamps/batch={batch_id}"))

    def views(self, spark: SparkSession) -> DataFrame:
        """``(log_offset, remoteAddr, arrival_time, window_start)`` of every record."""
        return spark.read.schema("log_offset bigint, remoteAddr string, arrival_time timestamp, "
                                 "window_start timestamp, batch bigint").parquet(f"{self.path}/stamped").drop("batch")

    def start(self, views: DataFrame, checkpoint: str, limit: int = web.RATE_LIMIT, trigger_once: bool = True):
        """Stamp views as they arrive and flag addresses with more than ``limit`` in a minute of arrival."""
        def run(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            self.stamp(spark, batch_id)
            at = self.stamps(spark).where(F.col("batch") == batch_id).select("arrival_time")
            minute = F.date_trunc("minute", "arrival_time")
            (self.history.extend(batch, batch_id).withColumn("arrival_time", at.scalar())
                 .select("log_offset", "remoteAddr", "arrival_time", minute.alias("window_start"))
                 .write.mode("overwrite").parquet(f"{self.path}/stamped/batch={batch_id}"))
            current = self.views(spark).where(F.col("window_start") == at.select(minute).scalar())
            counts = web.address_minutes(current.withColumn("log_time", F.col("arrival_time")))
            self.alerts(counts.where(F.col("count") > limit), batch_id)

        writer = views.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()
