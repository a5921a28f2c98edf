"""Jobs that deliver what they compute: to tables, side tables and consoles.

Each job takes ``(spark, tables_dir)``. Tables go to a fresh folder below
``spark.checkpoint.dir``, and the rows returned are those written, read back.
Records are printed where they are processed, on the executors' standard
output, so no task or driver sees all of them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.records import merge, split_routes
from tidepool.operators.tables import snapshot
from tidepool.plans import employees, records, retail, sales, scores, surveys, text, users, web
from tidepool.session import run_folder
from tidepool.sources import ingest, sinks

log = logging.getLogger(__name__)


def published(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as output ``name`` and return the written rows."""
    spark = df.sparkSession
    path = sinks.write_table(df, run_folder(spark, name), partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def print_records(df: DataFrame) -> None:
    """Print every record once, its values parted by commas."""
    sinks.foreach_record(df, lambda row: print(*row, sep=", "))


# --- raw records --------------------------------------------------------------

def record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log written without redelivered copies."""
    return published(records.record_dedup(spark, tables_dir), "record_dedup")


def partition_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records written to the partition that their key chooses."""
    return published(records.partition_by_rule(spark, tables_dir), "partition_by_rule", ["target_partition"])


def with_quarantine(decoded: DataFrame, name: str) -> DataFrame:
    """Write decoded records by status; rejected ones keep their raw bytes for replay."""
    raw = F.when(F.col("status") == "rejected", F.col("value"))
    return published(decoded.withColumn("value", raw), name, ["status"]).drop("value")


def json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot records decoded and stored, the undecodable ones in quarantine."""
    return with_quarantine(records.decoded_shots(spark, tables_dir), "json_ingest")


def raw_transactions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records decoded and stored, the undecodable ones in quarantine."""
    return with_quarantine(records.decoded_transactions(spark, tables_dir), "raw_transactions_ingest")


def raw_employee_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records decoded and stored, the undecodable ones in quarantine."""
    return with_quarantine(records.decoded_employees(spark, tables_dir), "raw_employee_ingest")


def shot_json_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoreboard table over raw JSON shots, the undecodable ones in quarantine."""
    return published(scores.json_scoreboard(json_ingest(spark, tables_dir)), "shot_json_scoreboard")


# --- retail -------------------------------------------------------------------

def retail_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked purchases, stored together with every output derived from them."""
    paths = retail.publish_all(spark, tables_dir, run_folder(spark, "retail_transactions"))
    return spark.read.schema(retail.retail_transactions(spark, tables_dir).schema).parquet(paths["purchases"])


def retail_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of purchase patterns."""
    return published(retail.retail_patterns(spark, tables_dir), "retail_patterns")


def retail_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of reward points per purchase."""
    return published(retail.retail_rewards(spark, tables_dir), "retail_rewards")


def retail_reward_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards with running totals, stored next to the other outputs of the masked purchases."""
    paths = retail.publish_all(spark, tables_dir, run_folder(spark, "retail_reward_totals"))
    return spark.read.schema(retail.retail_reward_totals(spark, tables_dir).schema).parquet(paths["reward_totals"])


def retail_large_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of purchases with a high unit price."""
    return published(retail.retail_large_purchases(spark, tables_dir), "retail_large_purchases")


def retail_department_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One output for each routed department."""
    return published(retail.retail_department_routes(spark, tables_dir), "retail_department_routes", ["route"])


# --- sales, scores and surveys ------------------------------------------------

def sales_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of sales statistics, one row a department."""
    return published(sales.sales_stats(spark, tables_dir), "sales_stats")


def sales_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of champions, one row a department."""
    return published(sales.sales_champion(spark, tables_dir), "sales_champion")


def player_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of reported scoreboard rows."""
    return published(scores.player_scoreboard(spark, tables_dir), "player_scoreboard")


def survey_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions with typed answers stored, the rejected ones in quarantine."""
    decoded = surveys.ingest(surveys.submissions(spark, tables_dir), F.col("payload").alias("value"))
    return with_quarantine(decoded, "survey_ingest")


# --- text lines ---------------------------------------------------------------

def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of long lines in upper case; logs how many were read and kept."""
    path = run_folder(spark, "text_normalize")
    log.info("lines: %s", text.publish_normalized(spark, tables_dir, path))
    return spark.read.schema("log_offset bigint, line_key string, line string").parquet(path)


def keyword_filter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each line with the label of its side of the split."""
    labelled = text.keyword_filter_split(spark, tables_dir)
    print_records(labelled.select("label", "line_key", "line"))
    return labelled


def word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each word with its length."""
    found = text.word_lengths(spark, tables_dir)
    print_records(found.select("word", "length"))
    return found


def line_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each record under its new key."""
    rekeyed = text.line_rekey(spark, tables_dir)
    print_records(rekeyed.select("key", "value"))
    return rekeyed


def line_upper_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each line in upper case, alone and with its key."""
    upper = text.line_upper_values(spark, tables_dir)
    print_records(upper.select("upper_value", "keyed_value"))
    return upper


def line_branch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the upper-case branch, then the branches merged back into one stream."""
    routed = text.line_branch_merge(spark, tables_dir)
    parts = split_routes(routed, ["StreamUpperCase", *text.MERGED_BRANCHES])
    print_records(parts["StreamUpperCase"].select("branch", "value"))
    print_records(merge(*[parts[name] for name in text.MERGED_BRANCHES]).select("value"))
    return routed


def line_foreach_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand each record's text to a side effect, which prints it."""
    texts = text.line_foreach_sink(spark, tables_dir)
    print_records(texts.select("text"))
    return texts


def line_forward_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output table of keyed records with upper-case values."""
    return published(text.line_forward_to_topic(spark, tables_dir), "line_forward_to_topic")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of counts, one row a word in lower case."""
    return published(text.word_count(spark, tables_dir), "word_count")


def word_count_exact_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of counts, one row a word, case kept."""
    return published(text.word_count_exact_case(spark, tables_dir), "word_count_exact_case")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of words, each with its number of occurrences so far."""
    return published(text.running_word_count(spark, tables_dir), "running_word_count")


# --- changelogs and late data -------------------------------------------------

def employee_titles_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored changelog of the IT-title table."""
    return published(employees.employee_titles_changelog(spark, tables_dir), "employee_titles_changelog")


def employee_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IT-title table that the stored changelog leads to."""
    changes = employee_titles_changelog(spark, tables_dir)
    return snapshot(changes, ["empNo"], "log_offset", changes.columns).select("empNo", *employees.FIELDS)


def employee_history(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """The stored version history, extended batch by batch; closed versions are written once."""
    changes = employees.changelog(spark, tables_dir, distinct=False)
    folder = run_folder(spark, "employee_history")
    for batch in employees.offset_batches(changes, batches):
        ingest.extend_history(spark, folder, batch, ["empNo"], "log_offset", employees.FIELDS)
    stored = ingest.read_history(spark, folder)
    if stored is None:
        return employees.employee_history(spark, tables_dir)
    return stored.select("empNo", *employees.FIELDS, "valid_from", "valid_to",
                         F.col("valid_to").isNull().alias("current"))


def changelog_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted address log as a table."""
    return published(users.changelog_compaction(spark, tables_dir), "changelog_compaction")


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views stored by whether they came late; the late ones form a side table."""
    return published(web.late_records(spark, tables_dir), "late_records", ["late"])


def windowed_counts_drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL minute counts without late views, which stay readable in a side table."""
    views = web.raw_views(spark, tables_dir, "log_partition", "log_time", "url")
    return web.on_time_counts(published(web.late_flags(views), "views_by_lateness", ["late"]))
