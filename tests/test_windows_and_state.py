"""Windows, late data, capped score state, custom state and sales champions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same_frames

from tidepool.operators import state, windows
from tidepool.plans import text

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return (T0 + timedelta(seconds=seconds)).replace(tzinfo=None)


def events(spark, seconds, key="k"):
    return spark.createDataFrame([(i, key, T0 + timedelta(seconds=s)) for i, s in enumerate(seconds)],
                                 "seq bigint, key string, ts timestamp")


def test_tumbling_and_closing(spark):
    df = events(spark, [0, 59, 60])
    counts = windows.window_counts(df, "key", "ts", "1 minute")
    assert sorted((r.window_start, r["count"]) for r in counts.collect()) == [(at(0), 2), (at(60), 1)]
    closed = windows.closed_windows(counts, df.select(F.max("ts")).scalar())
    assert [(r.window_start, r["count"]) for r in closed.collect()] == [(at(0), 2)]


def test_hopping_puts_a_record_in_six_windows(spark):
    counts = windows.window_counts(events(spark, [65]), "key", "ts", "1 minute", "10 seconds")
    assert sorted(r.window_start for r in counts.collect()) == [at(s) for s in (10, 20, 30, 40, 50, 60)]


def test_sliding_windows_are_data_driven(spark):
    got = windows.sliding_counts(events(spark, [100, 130, 200]), "key", "ts", 60_000, 60_000)
    assert sorted((r.window_start, r.window_end, r["count"]) for r in got.collect()) == [
        (at(40), at(100), 1), (at(70), at(130), 2), (at(100.001), at(160.001), 1),
        (at(140), at(200), 1)]


def test_sessions_merge_at_exactly_one_gap(spark):
    got = windows.sessions(events(spark, [0, 60, 121]), "key", "ts", 60, bucket_seconds=30)
    assert sorted((r.session_start, r.session_end, r["count"]) for r in got.collect()) == [
        (at(0), at(60), 2), (at(121), at(121), 1)]


def test_late_record_against_partition_stream_time(spark):
    df = spark.createDataFrame([(0, 0, T0 + timedelta(seconds=1)), (1, 0, T0 + timedelta(seconds=70)),
                                (2, 0, T0 + timedelta(seconds=2)), (3, 1, T0 + timedelta(seconds=3))],
                               "seq bigint, p int, ts timestamp")
    got = windows.flag_late(df, "p", "seq", "ts", span=1)
    assert sorted((r.seq, r.late) for r in got.collect()) == [(0, False), (1, False), (2, True),
                                                             (3, False)]


def test_scoreboard_caps_at_ten_shots(spark):
    scores = [6, 9, 3, 4, 5, 6, 7, 8, 2, 1, 10, 0]
    shots = spark.createDataFrame([("Max", i, s) for i, s in enumerate(scores)] + [("Max", 1, 9)],
                                  "playerName string, log_offset bigint, score int")
    rows = state.capped_scoreboard(shots, "playerName", "log_offset", F.col("score")).collect()
    assert sorted((r["count"], r.best_score, r.last_score) for r in rows) == [
        (c, 9, scores[c - 1]) for c in range(2, 11)]


def test_process_with_state_matches_running_count(spark, sf0001):
    def count_step(key, seen, rows):
        seen = seen or 0
        n = list(range(seen + 1, seen + len(rows) + 1))
        return seen + len(rows), pd.DataFrame({"log_offset": rows["log_offset"],
                                               "position": rows["position"],
                                               "word": rows["word"], "n": n})
    lines = text.lines(spark, sf0001, "line", where=F.col("line").isNotNull())
    occ = text.occurrences(lines)
    folded = state.process_with_state(occ, "word", ["log_offset", "position"], count_step,
                                      "log_offset bigint, position int, word string, n bigint")
    expected = text.running_counts(lines, span=64)
    assert_same_frames(folded, expected)


def test_sessions_match_a_plain_fold_across_buckets(spark):
    import random
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 5 + ["a", "b"]), rng.randint(0, 3000)) for _ in range(300)]
    df = spark.createDataFrame([(k, T0 + timedelta(seconds=s)) for k, s in rows],
                               "key string, ts timestamp")
    expected = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(s for k, s in rows if k == key)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last <= 60:
                last, n = t, n + 1
            else:
                expected.append((key, at(start), at(last), n))
                start, last, n = t, t, 1
        expected.append((key, at(start), at(last), n))
    for bucket in (7, 45, 100_000):
        got = windows.sessions(df, "key", "ts", 60, bucket_seconds=bucket).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected), bucket


def test_shot_json_scoreboard_follows_decoded_shots(spark, sf0001):
    from tidepool.plans import records, scores
    shots = (records.json_ingest(spark, sf0001)
             .where((F.col("status") == "ok") & F.col("key").isNotNull()).collect())
    by_player = {}
    for r in sorted(shots, key=lambda r: r.offset):
        by_player.setdefault(r.key, []).append(r)
    expected = []
    for player, rs in by_player.items():
        best = None
        for count, r in enumerate(rs[:10], start=1):
            score = r.score or 0
            best = score if best is None else max(best, score)
            if best > 8:
                expected.append((player, r.partition, r.offset, count, best, score))
    got = [tuple(r) for r in scores.shot_json_scoreboard(spark, sf0001).collect()]
    assert sorted(got) == sorted(expected)


def test_sliding_windows_match_brute_force_across_buckets(spark):
    import random
    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 4 + ["a"]), rng.randint(0, 400_000)) for _ in range(250)]
    df = spark.createDataFrame([(k, T0 + timedelta(milliseconds=ms)) for k, ms in rows],
                               "key string, ts timestamp")
    expected = set()
    for key in {k for k, _ in rows}:
        times = [ms for k, ms in rows if k == key]
        for e in set(times) | {t + 60_001 for t in times}:
            n = sum(1 for t in times if e - 60_000 <= t <= e)
            if n:
                expected.add((key, e, n))
    for bucket in (60_000, 90_000, 10_000_000):
        got = windows.sliding_counts(df, "key", "ts", 60_000, bucket).collect()
        as_ms = {(r.key, round((r.window_end - at(0)).total_seconds() * 1000), r["count"])
                 for r in got}
        assert len(got) == len(expected) and as_ms == expected, bucket


def _busiest_task(spark, df) -> int:
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep small shuffles split as a large job would be
    try:
        return max(r["count"] for r in
                   df.groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.set(key, before)


def test_hot_key_sessions_and_pairs_spread_over_tasks(spark):
    from tidepool.operators import joins
    # Nine in ten records belong to one key, spread over a day.
    rows = spark.range(0, 20_000).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("key"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 4).alias("ts"),
        F.col("id").alias("seq"))
    sessions = windows.sessions(rows, "key", "ts", 60, bucket_seconds=600,
                                record_id="seq")
    # The hot key's one session spans about 120 buckets.
    assert sessions.where("key = 'hot'").first()["count"] == 18_000
    left = rows.select("key", F.col("seq").alias("l"), F.col("ts").alias("lt"))
    right = rows.select("key", F.col("seq").alias("r"), F.col("ts").alias("rt"))
    pairs = joins.interval_join(left, right, "key", "lt", "rt", 4)
    assert _busiest_task(spark, pairs) < 0.5 * pairs.count()
