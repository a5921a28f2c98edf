"""Ingest, merge and sink laws: exactly once, idempotent, resumable."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_frames

from tidepool.plans import employees, records, retail, surveys, text
from tidepool.sources import ingest, sinks
from tidepool.sources.logs import read_table


def test_incremental_ingest_any_run_boundaries(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "raw_records")
    cut = raw.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    target, state = f"{scratch_dir}/target", f"{scratch_dir}/state"
    assert ingest.ingest_run(spark, raw.where(F.col("timestamp") < cut), target, state)
    # A stopped run: data written, progress never committed.
    version = 2
    raw.where(F.col("timestamp") >= cut).write.mode("overwrite").parquet(f"{target}/run={version}")
    assert ingest.ingest_run(spark, raw, target, state)
    assert not ingest.ingest_run(spark, raw, target, state)
    got = ingest.ingested(spark, target, state)
    assert got.count() == raw.dropDuplicates(["topic", "partition", "offset"]).count()
    assert got.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    progress = {(r.topic, r.partition): r.next_offset
                for r in ingest.committed_progress(spark, state).collect()}
    expected = {(r.topic, r.partition): r.n for r in
                raw.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("n")).collect()}
    assert progress == expected


def test_ingested_offsets_are_skipped_in_the_scan(spark, scratch_dir):
    rows = [("a", 0, 1), ("a", 0, 5), ("a", 1, 1), ("b", 0, 1), (None, 0, 1), ("a", None, 1), ("a", 0, None)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint").write.parquet(f"{scratch_dir}/log")
    progress = spark.createDataFrame([("a", 0, 5), (None, 0, 9)], "topic string, partition int, next_offset bigint")
    fresh = ingest.not_yet_ingested(spark.read.parquet(f"{scratch_dir}/log"), progress)
    assert {tuple(r) for r in fresh.collect()} == {rows[1], *rows[2:6]}
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = fresh.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,5)" in plan.split("PushedFilters")[1]


def test_merge_batches_equal_snapshot_and_reapply_is_noop(spark, sf0001, scratch_dir):
    cl = employees.changelog(spark, sf0001, distinct=False)
    cuts = [0, 40, 41, 200, 10**9]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        batch = cl.where((F.col("log_offset") >= lo) & (F.col("log_offset") < hi))
        ingest.merge_batch(spark, batch, scratch_dir, ["empNo"], "log_offset", employees.FIELDS)
        upto = cl.where(F.col("log_offset") < hi)
        live = ingest.merged_table(spark, scratch_dir).where(~F.col("deleted")).drop("deleted")
        snap = employees.current(upto).select(*live.columns)
        assert_same_frames(live, snap)
    before = ingest.merged_table(spark, scratch_dir)
    first = cl.where(F.col("log_offset") < 40)
    ingest.merge_batch(spark, first, scratch_dir, ["empNo"], "log_offset", employees.FIELDS)
    after = ingest.merged_table(spark, scratch_dir)
    assert_same_frames(after, before)
    assert ingest.applied_upto(spark, scratch_dir) == cl.agg(F.max("log_offset")).first()[0]


def test_keyed_records_round_trip(spark, sf0001):
    written = text.sink_records(spark, sf0001)
    back = written.select(F.decode("key", "UTF-8").alias("word"),
                          sinks.decode_big_endian_long(F.col("value")).alias("count"))
    counts = text.word_count(spark, sf0001)
    assert_same_frames(back, counts)
    assert written.select(F.length("value").alias("n")).distinct().collect()[0].n == 8


def test_json_export_round_trips(spark, sf0001):
    out = retail.json_export(spark, sf0001)
    decoded = out.select("log_offset", F.from_json("value_json", retail.TRANSACTION_DDL).alias("v")) \
        .select("log_offset", "v.*")
    original = retail.purchases(spark, sf0001)
    assert_same_frames(decoded, original)
    null_zip = original.where(F.col("zipCode").isNull()).select("log_offset")
    texts = out.join(null_zip, "log_offset").collect()
    assert texts and all('"zipCode":null' in r.value_json for r in texts)
    dates = out.select(F.get_json_object("key_json", "$.transactionDate").alias("d")) \
        .where(F.col("d").isNotNull()).first().d
    assert dates.endswith("+00:00") and "T" in dates


def test_partition_rule_and_folders(spark, scratch_dir):
    df = spark.createDataFrame([(1, "key1"), (2, "key2"), (3, "key3"), (4, None)],
                               "log_offset bigint, line_key string")
    tagged = records.target_partitions(df)
    assert [r.target_partition for r in tagged.orderBy("log_offset").collect()] == [1, 1, 0, 0]
    sinks.write_table(tagged, f"{scratch_dir}/out", partition_by=["target_partition"])
    assert sorted(p for p in os.listdir(f"{scratch_dir}/out") if p.startswith("target")) == [
        "target_partition=0", "target_partition=1"]


def test_retail_fan_out_writes_masked_outputs(spark, sf0001, scratch_dir):
    paths = retail.publish_all(spark, sf0001, scratch_dir, span=64)
    assert set(paths) == {"purchases", "patterns", "rewards", "reward_totals", "large_purchases",
                          "department_coffee", "department_electic"}
    stored = spark.read.parquet(paths["purchases"])
    assert stored.where(~F.col("creditCardNumber").startswith("XXXX-XXXX-XXXX-")).count() == 0
    assert_same_frames(spark.read.parquet(paths["rewards"]), retail.retail_rewards(spark, sf0001))
    assert_same_frames(spark.read.parquet(paths["reward_totals"]), retail.retail_reward_totals(spark, sf0001))


def test_survey_statistics_on_worked_case(spark):
    # Submissions, including the truncated and malformed ones, are made up for the test.
    subs = spark.createDataFrame(
        [(1, "1", '[{"questionId":"1","answer":"A"},{"questionId":"2","answer":"B"}]'),
         (2, "1", '[{"questionId":"1","answer":"A"},{"questionId":"1","answer":"A"}]'),
         (3, "1", '[{"questionId":"1","answer":"C"},{"questionId":"2","answer":"B"}]'),
         (4, "1", '[{"questionId":"1","answer":"B"}'), (5, "1", None), (6, "1", "[1, 2]"),
         (7, "2", '[{"questionId":"1","answer":"A"}]')],
        "submission_id bigint, template_id string, payload string")
    ingested = surveys.ingest(subs)
    assert [r.status for r in ingested.orderBy("submission_id").collect()] == [
        "ok", "ok", "ok", "rejected", "rejected", "rejected", "ok"]
    questions = spark.createDataFrame(
        [("1", q, f"Q{q}", o, o.lower(), i) for q in ("1", "2") for i, o in enumerate("ABCD")],
        "template_id string, questionId string, question string, option_value string, "
        "option_label string, option_order int")
    template = spark.createDataFrame([("1",)], "templateId string")
    got = {(r.questionId, r.option_value): (r.totalNumber, r["count"])
           for r in surveys.statistics(ingested, questions, template).collect()}
    assert {k: v[1] for k, v in got.items()} == {
        ("1", "A"): 2, ("1", "B"): 0, ("1", "C"): 1, ("1", "D"): 0,
        ("2", "A"): 0, ("2", "B"): 2, ("2", "C"): 0, ("2", "D"): 0}
    assert {v[0] for v in got.values()} == {3}


def test_normalize_reports_metrics(spark, sf0001, scratch_dir):
    metrics = text.publish_normalized(spark, sf0001, f"{scratch_dir}/norm")
    written = spark.read.parquet(f"{scratch_dir}/norm")
    assert metrics["kept"] == written.count()
    assert metrics["read"] == text.lines(spark, sf0001, "line").count()
    assert written.where(F.col("line") != F.upper("line")).count() == 0


def test_decoded_records_quarantine_raw_bytes(spark, sf0001, scratch_dir):
    paths = records.publish_decoded(records.decoded_shots(spark, sf0001), scratch_dir)
    bad = spark.read.parquet(paths["quarantine"])
    good = spark.read.parquet(paths["records"])
    total = records.json_ingest(spark, sf0001)
    assert bad.count() + good.count() == total.count()
    assert bad.schema["value"].dataType.simpleString() == "binary"
    assert bad.count() == total.where(F.col("status") == "rejected").count()


def test_headcount_changes_end_at_group_counts(spark, sf0001):
    changes = employees.department_headcount_changes(spark, sf0001)
    last = {r.department: r["count"] for r in changes.orderBy("log_offset", "delta").collect()}
    final = {r.department: r["count"] for r in employees.table_group_count(spark, sf0001).collect()}
    assert last == final


def test_survey_publish_splits_ok_and_rejected(spark, sf0001, scratch_dir):
    paths = surveys.publish_submissions(spark, sf0001, scratch_dir)
    ok = spark.read.parquet(paths["submissions"])
    bad = spark.read.parquet(paths["quarantine"])
    states = surveys.survey_ingest(spark, sf0001)
    assert ok.count() == states.where("status = 'ok'").count()
    assert bad.count() == states.where("status = 'rejected'").count()


def test_history_extends_without_rewriting_closed_versions(spark, sf0001, scratch_dir):
    cl = employees.changelog(spark, sf0001)
    high = cl.agg(F.max("log_offset")).first()[0]
    cuts = [0, high // 3, 2 * high // 3, high + 1]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        batch = cl.where((F.col("log_offset") >= lo) & (F.col("log_offset") < hi))
        ingest.extend_history(spark, scratch_dir, batch, ["empNo"], "log_offset", employees.FIELDS)
    first_closed = spark.read.parquet(f"{scratch_dir}/closed/batch=1").count()
    got = ingest.read_history(spark, scratch_dir)
    expected = employees.history(cl).drop("current")
    assert_same_frames(got, expected)
    assert spark.read.parquet(f"{scratch_dir}/closed/batch=1").count() == first_closed


def test_topic_reader_needs_the_connector(spark):
    from tidepool.sources import kafka
    import pytest
    try:
        kafka.read_topics(spark, "localhost:1", ["transactions"],
                          starting={"transactions": {0: 900, 1: -2}})
    except Exception as err:
        assert "kafka" in str(err).lower()
    else:
        pytest.skip("a Kafka connector is installed")


def test_merge_rewrites_only_the_parts_with_changed_keys(spark, scratch_dir):
    def batch(*rows):
        return spark.createDataFrame(rows, "id string, seq bigint, name string, deleted boolean")
    rows = [(f"k{i}", i, "old", False) for i in range(200)]
    ingest.merge_batch(spark, batch(*rows, (None, 200, "no key", False)), scratch_dir, ["id"], "seq", ["name"], parts=8)
    before = ingest.merged_parts(spark, scratch_dir)
    assert set(before) == set(range(8))
    # The number of parts given later doesn't count.
    ingest.merge_batch(spark, batch(("k7", 300, "new", False)), scratch_dir, ["id"], "seq", ["name"], parts=3)
    after = ingest.merged_parts(spark, scratch_dir)
    assert len([p for p in before if after[p] != before[p]]) == 1 and set(after) == set(before)
    expected = {r[0]: r[2] for r in rows} | {"k7": "new"}
    table = ingest.merged_table(spark, scratch_dir)
    assert table.count() == 200 and {r.id: r.name for r in table.collect()} == expected
    ingest.merge_batch(spark, batch((None, 301, "no key", False)), scratch_dir, ["id"], "seq", ["name"])
    assert ingest.merged_parts(spark, scratch_dir) == after
    assert ingest.applied_upto(spark, scratch_dir) == 301


def test_merge_resumes_after_the_last_applied_offset(spark, sf0001, scratch_dir):
    cl = employees.changelog(spark, sf0001, distinct=False)
    ingest.merge_batch(spark, cl.where(F.col("log_offset") < 100), scratch_dir, ["empNo"],
                       "log_offset", employees.FIELDS)
    assert ingest.merge_since(spark, cl, scratch_dir, ["empNo"], "log_offset",
                              employees.FIELDS) is not None
    assert ingest.merge_since(spark, cl, scratch_dir, ["empNo"], "log_offset",
                              employees.FIELDS) is None
    live = ingest.merged_table(spark, scratch_dir).where(~F.col("deleted")).drop("deleted")
    assert_same_frames(live, employees.current(cl).select(*live.columns))


def test_console_sink_prints_labelled_rows(spark, capsys):
    df = spark.createDataFrame([(1, "kafka rocks")], "log_offset bigint, line string")
    sinks.print_rows(df, "filter-print-processor")
    out = capsys.readouterr().out
    assert "filter-print-processor" in out and "kafka rocks" in out


def test_console_sink_prints_every_row(spark, capsys):
    sinks.print_rows(spark.range(25), "numbers")
    assert capsys.readouterr().out.count("numbers") == 25


def test_history_ignores_changes_that_arrive_again(spark, scratch_dir):
    rows = [(1, "a", "x", False), (2, "a", "y", False), (3, "b", "z", False), (3, "b", "z", False)]
    changes = spark.createDataFrame(rows, "seq bigint, id string, name string, deleted boolean")
    ingest.extend_history(spark, scratch_dir, changes, ["id"], "seq", ["name"])
    before = sorted(map(str, ingest.read_history(spark, scratch_dir).collect()))
    assert len(before) == 3
    ingest.extend_history(spark, scratch_dir, changes.where("seq = 1"), ["id"], "seq", ["name"])
    assert sorted(map(str, ingest.read_history(spark, scratch_dir).collect())) == before


def test_foreach_runs_once_per_record(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    def effect(row):
        assert row.text.startswith("key:") and ", value:" in row.text
        seen.add(1)
    texts = text.line_foreach_sink(spark, sf0001)
    sinks.foreach_record(texts, effect)
    assert seen.value == texts.count()


def test_rule_folders_and_distinct_log(spark, sf0001, scratch_dir):
    path = records.publish_by_rule(spark, sf0001, f"{scratch_dir}/rule")
    back = spark.read.parquet(path)
    assert back.count() == records.partition_by_rule(spark, sf0001).count()
    wrong = back.where((F.col("target_partition") == 1)
                       != (F.coalesce(F.col("line_key").rlike("[12]"), F.lit(False))))
    assert wrong.count() == 0
    dedup = spark.read.parquet(records.publish_distinct(spark, sf0001, f"{scratch_dir}/raw"))
    assert dedup.count() == dedup.dropDuplicates(["topic", "partition", "offset"]).count()
