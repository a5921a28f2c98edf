"""Streams over windows and joins: late records, late copies and a restart give the batch result."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_frames
from tidepool.operators import windows
from tidepool.plans import text, users, web
from tidepool.schemas import TABLES
from tidepool.streaming import revised
from tidepool.streaming.sources import read_stream

START = datetime(2024, 3, 1, 21, 58)
FUTURE = START + timedelta(days=3)


def log(table, row):
    """Two deliveries: the second has records three hours late, copies of the first and a last record far ahead."""
    draw = random.Random(7)
    first = [row(draw, i, START + timedelta(hours=3, seconds=draw.randrange(400))) for i in range(60)]
    # Some early ones lie where the late ones will fall, so sessions join and tables are revised.
    first += [row(draw, i, START + timedelta(seconds=draw.randrange(400))) for i in range(60, 90)]
    late = [row(draw, i, START + timedelta(seconds=draw.randrange(400))) for i in range(90, 130)]
    last = tuple([130, *([0] if "log_partition" in TABLES[table] else []), FUTURE])
    last += (None,) * (len(first[0]) - len(last))
    return first, [*late, *first[:20], last]


def view(draw, i, t):
    return i, i % 2, t, draw.choice(["/a", "/b", None]), draw.choice(["1.1.1.1", "2.2.2.2", "3.3.3.3", None])


def line(draw, i, t):
    return i, i % 2, t, "k", draw.choice(["a b a", "b", "", None])


def change(draw, i, t):
    return i, t, draw.choice(["u", "v", "w", None]), draw.choice(["x", "y", "z", None])


ROWS = {"page_views": view, "text_lines": line, users.NAMES: change, users.ADDRESSES: change}


def sessions(views):
    return windows.sessions(views.where(F.col("remoteAddr").isNotNull()), "remoteAddr", "log_time", 60)


def live(rows):
    return rows.where("userKey is not null and value is not null")


def changes(rows):
    return rows.where("userKey is not null").withColumn("deleted", F.col("value").isNull())


JOBS = {
    "hopping": (revised.url_hopping_counts, revised.url_hopping_results, ["page_views"], web.url_hops),
    "tumbling": (revised.address_minutes, revised.address_minute_results, ["page_views"], web.address_minutes),
    "words": (revised.windowed_words, revised.windowed_word_results, ["text_lines"],
              lambda rows: text.windowed_counts(rows.where("line is not null"))),
    "sliding": (revised.url_sliding_counts, revised.url_sliding_results, ["page_views"],
                lambda rows: windows.sliding_counts(rows.where("url is not null"), "url", "log_time")),
    "sessions": (revised.address_sessions, revised.address_session_results, ["page_views"], sessions),
    "pairs": (revised.name_address_pairs, revised.name_address_pair_results, [users.NAMES, users.ADDRESSES],
              lambda n, a: users.pair_changes(live(n), live(a))),
    "left pairs": (lambda *args: revised.name_address_pairs(*args, how="left"), revised.name_address_pair_results,
                   [users.NAMES, users.ADDRESSES], lambda n, a: users.pair_changes(live(n), live(a), "left")),
    "enriched": (revised.names_with_address, revised.enriched_name_results, [users.NAMES, users.ADDRESSES],
                 lambda n, a: users.enrich_names(live(n), changes(a), keep_missing=True)),
    "join changes": (revised.name_address_join_changes, revised.name_address_change_results,
                     [users.NAMES, users.ADDRESSES], lambda n, a: users.join_changes(changes(n), changes(a))),
}


def deliver(spark, folder, tables, start):
    for i in range(2):
        for table in tables:
            rows = log(table, ROWS[table])[i]
            spark.createDataFrame(rows, TABLES[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")
        start([read_stream(spark, f"{folder}/{table}", table) for table in tables]).awaitTermination()
    return [spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}").distinct() for table in tables]


@pytest.mark.parametrize("name", JOBS)
def test_late_records_and_copies_give_the_batch_result(spark, scratch_dir, name):
    job, results, tables, batch = JOBS[name]
    out = f"{scratch_dir}/out"
    inputs = deliver(spark, scratch_dir, tables, lambda streams: job(*streams, out, f"{scratch_dir}/ck"))
    expected = batch(*inputs)
    assert expected.count() > 5
    assert_same_frames(results(out).read(spark).select(*expected.columns), expected)


def test_arrival_stamps_stay_and_count_each_view_once(spark, scratch_dir):
    alerts = revised.ArrivalAlerts(f"{scratch_dir}/out")
    stamps = []

    def start(streams):
        if stamps:
            stamps.append({r["log_offset"]: r["arrival_time"] for r in alerts.views(spark).collect()})
        stamps.append({})
        return alerts.start(streams[0], f"{scratch_dir}/ck")

    (views,) = deliver(spark, scratch_dir, ["page_views"], start)
    rows = alerts.views(spark).collect()
    after = {r["log_offset"]: r["arrival_time"] for r in rows}
    before = stamps[1]
    assert len(rows) == len(after) == views.count() > len(before) > 0
    assert all(after[offset] == at for offset, at in before.items())
    assert max(before.values()) <= min(at for offset, at in after.items() if offset not in before)
    minute = F.window("arrival_time", "1 minute")
    expected = (alerts.views(spark).where("remoteAddr is not null").groupBy("remoteAddr", minute.alias("w"))
                .count().where("count > 10").select("remoteAddr", "w.start", "w.end", "count"))
    got = alerts.alerts.read(spark).select("remoteAddr", "window_start", "window_end", "count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_a_replayed_batch_keeps_its_stamp(spark, scratch_dir):
    alerts = revised.ArrivalAlerts(scratch_dir)
    alerts.stamp(spark, 0)
    first = alerts.stamps(spark).collect()
    alerts.stamp(spark, 0)
    assert alerts.stamps(spark).collect() == first


@pytest.fixture()
def few_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("start", [
    lambda views, path, ck: revised.ArrivalAlerts(path).start(views, ck),
    revised.url_hopping_counts,
    revised.address_minutes,
    revised.address_sessions,
], ids=["arrival alerts", "hopping", "minutes", "sessions"])
def test_a_large_micro_batch_is_stored_by_tasks_of_bounded_size(spark, scratch_dir, few_shuffle_partitions, start):
    n = 4 * revised.TASK_RECORDS
    (spark.range(n).selectExpr("id log_offset", "0 log_partition", "timestamp_millis(id) log_time", "'/a' url",
                               "concat('10.0.0.', id % 200) remoteAddr").coalesce(1).write.parquet(f"{scratch_dir}/in"))
    start(read_stream(spark, f"{scratch_dir}/in", "page_views"), f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    stored = spark.read.parquet(f"{scratch_dir}/out/page_views").groupBy("_metadata.file_path").count()
    sizes = [r["count"] for r in stored.collect()]
    assert sum(sizes) == n
    assert max(sizes) <= 1.1 * revised.TASK_RECORDS
