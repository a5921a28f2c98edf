"""Jobs deliver the rows that their plans state, and keep side outputs readable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_frames
from tidepool import jobs
from tidepool.operators import records as routing
from tidepool.plans import records, surveys, text, users, web
from tidepool.sources import sinks
from tidepool.sources.logs import read_table


def folder_of(df, name: str) -> str:
    path = df.inputFiles()[0].removeprefix("file://")
    return path[:path.index("/", path.index(f"/{name}/") + len(name) + 2)]


def test_rejected_records_keep_their_bytes_and_late_ones_a_side_table(spark, sf0001):
    shots = jobs.json_ingest(spark, sf0001)
    bad = spark.read.parquet(f"{folder_of(shots, 'json_ingest')}/status=rejected")
    expected = records.quarantine(records.decoded_shots(spark, sf0001))
    assert_same_frames(bad.select(*expected.columns), expected)
    answers = jobs.survey_ingest(spark, sf0001)
    bad = spark.read.parquet(f"{folder_of(answers, 'survey_ingest')}/status=rejected")
    payloads = {r.submission_id: r.payload for r in surveys.submissions(spark, sf0001).collect()}
    rejected = surveys.survey_ingest(spark, sf0001).where("status = 'rejected'").collect()
    assert {r.submission_id: r.value for r in bad.collect()} == {
        r.submission_id: payloads[r.submission_id] for r in rejected} != {}
    late = jobs.late_records(spark, sf0001)
    side = spark.read.parquet(f"{folder_of(late, 'late_records')}/late=true")
    assert side.count() == web.late_records(spark, sf0001).where("late").count() > 0


def test_written_tables_are_replaced_by_a_rerun(spark, scratch_dir):
    for _ in range(2):
        sinks.write_table(spark.range(5), f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 5


def test_source_records_are_the_decoded_distinct_log(spark, sf0001):
    def key(r):
        return r.topic, r.partition, r.offset

    def as_text(raw):
        return None if raw is None else bytes(raw).decode("utf-8", "replace")
    raw = {key(r): (r.timestamp, as_text(r.key), as_text(r.value))
           for r in read_table(spark, sf0001, "raw_records").collect()}
    got = records.source_records(spark, sf0001).collect()
    assert len(got) == len(raw) and {key(r): (r.timestamp, r.key, r.value) for r in got} == raw
    replayed = {key(r) for r in records.source_offset_range(spark, sf0001).collect()}
    assert replayed == {(t, p, o) for t, p, o in raw
                        if t == "transactions" and (p == 0 and o >= 900 or p == 1)}


def test_processing_time_counts_cover_every_view(spark, sf0001):
    views = web.views(spark, sf0001, "remoteAddr", where=F.col("remoteAddr").isNotNull())
    got = web.assign_time(spark, sf0001).groupBy("remoteAddr").agg(F.sum("count").alias("count"))
    assert_same_frames(got, views.groupBy("remoteAddr").count())


def test_complement_keeps_rows_without_an_answer(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, hit boolean")
    assert {r.id for r in routing.filter_not(df, F.col("hit")).collect()} == {2, 3}


def test_equal_keys_meet_in_one_partition(spark):
    df = routing.repartition_by_key(spark.range(100).withColumn("k", F.col("id") % 7), "k", partitions=5)
    places = df.withColumn("p", F.spark_partition_id()).groupBy("k").agg(F.countDistinct("p").alias("n"))
    assert {r.n for r in places.collect()} == {1}


def test_left_interval_join_plans_one_join(spark, sf0001):
    plan = users.interval_join_left(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
