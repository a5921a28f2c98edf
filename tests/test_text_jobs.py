"""Text jobs on small worked inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import records as routing
from tidepool.plans import text

SCHEMA = "log_offset bigint, line_key string, line string"


def lines(spark, values, keys=None):
    keys = keys or [None] * len(values)
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(zip(keys, values))], SCHEMA)


def test_normalize_keeps_long_lines_upper_cased(spark):
    df = lines(spark, ["hello", "streams", None, "straße!"]).where(F.col("line").isNotNull())
    assert [r.line for r in text.normalize(df).orderBy("log_offset").collect()] == [
        "STREAMS", "STRASSE!"]


def test_branches_first_match_and_merge(spark):
    df = lines(spark, ["Apache Kafka", "Kafka Stream", "Stream x", "other"])
    got = [(r.branch, r.value, r.merged)
           for r in text.branch_and_merge(df).orderBy("log_offset").collect()]
    assert got == [("Apache", "Apache Kafka", True), ("Kafka", "Kafka Stream", False),
                   ("StreamUpperCase", "STREAM X", False), ("default", "other", True)]
    tagged = routing.route(df, [("Apache", F.col("line").contains("Apache"))], default="default")
    parts = routing.split_routes(tagged, ["Apache", "default"])
    merged = routing.merge(parts["Apache"], parts["default"])
    assert sorted(r.line for r in merged.collect()) == ["Apache Kafka", "Kafka Stream",
                                                        "Stream x", "other"]


def test_upper_values_write_a_null_key_as_text(spark):
    got = text.upper_values(lines(spark, ["x"], [None])).first()
    assert (got.upper_value, got.keyed_value) == ("X", "NULL---X")


def test_foreach_text_and_forwarding(spark):
    df = lines(spark, ["a b", None], ["k1", None])
    assert [r.text for r in text.foreach_text(df).orderBy("log_offset").collect()] == [
        "key:k1, value:a b", "key:null, value:null"]


def test_running_counts_follow_arrival_order(spark):
    df = lines(spark, ["hello kafka", "hello kafka"])
    got = [(r.word, r.n) for r in text.running_counts(df, span=1)
           .orderBy("log_offset", "position").collect()]
    assert got == [("hello", 1), ("kafka", 1), ("hello", 2), ("kafka", 2)]


def test_word_counts_lower_and_exact(spark):
    df = lines(spark, ["this is kafka streams", "kafka streams is so efficient", "Kafka  x "])
    lower = {r.word: r["count"] for r in text.count_words(df).collect()}
    assert lower == {"this": 1, "is": 2, "kafka": 3, "streams": 2, "so": 1, "efficient": 1,
                     "": 1, "x": 1}
    exact = {r.word: r["count"] for r in text.count_words(df, lower=False).collect()}
    assert exact["Kafka"] == 1 and exact["kafka"] == 2


def test_lengths_count_code_points(spark):
    df = lines(spark, ["🚀 ab"])
    got = [(r.word, r.length) for r in text.tokens_with_length(df).orderBy("position").collect()]
    assert got == [("🚀", 1), ("ab", 2)]


def test_keyword_labels_are_case_sensitive(spark):
    df = lines(spark, ["use kafka", "Kafka", None])
    assert [r.label for r in text.keyword_labels(df).orderBy("log_offset").collect()] == [
        "filter-print-processor", "filternot-print-processor", "filternot-print-processor"]


def test_tasks_of_running_counts_stay_small_when_lines_are_many(spark):
    many = spark.range(100_000).selectExpr("id log_offset", "concat('w', id % 1000) line")
    counts = text.running_counts(many)
    assert counts.agg(F.max("n")).first()[0] == 100
    tasks = counts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert tasks < 12_500  # an eighth: what each of the session's eight shuffle partitions would hold
