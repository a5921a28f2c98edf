"""Text-line jobs: normalising, routing, tokenising and word counts.

Input is the ``text_lines`` log (``log_offset, log_partition, log_time,
line_key, line``); redelivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import (ASCII_WHITESPACE, lower_text, or_null_text,
                                     split_tokens, text_length, upper_text)
from tidepool.operators import records, scan, sketches
from tidepool.operators.windows import window_counts
from tidepool.sources.logs import read_records

TABLE = "text_lines"
BRANCHES = [("Apache", "Apache"), ("Kafka", "Kafka"), ("StreamUpperCase", "Stream")]
MERGED_BRANCHES = ("Apache", "default")


def lines(spark: SparkSession, tables_dir: str, *columns: str,
          where: Column | None = None) -> DataFrame:
    """Distinct text records with the chosen columns."""
    return read_records(spark, tables_dir, TABLE, list(columns) or None, where)


# --- record-level jobs -------------------------------------------------------

def normalize(df: DataFrame, min_length: int = 5) -> DataFrame:
    """Lines longer than ``min_length`` code points, upper-cased."""
    return (df.where(text_length(F.col("line")) > min_length)
              .select("log_offset", "line_key", upper_text(F.col("line")).alias("line")))


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep lines longer than five characters and upper-case them."""
    return normalize(lines(spark, tables_dir, "line_key", "line",
                           where=F.col("line").isNotNull()))


def keyword_labels(df: DataFrame, keyword: str = "kafka") -> DataFrame:
    """Label each line by whether it contains ``keyword`` (case-sensitive)."""
    hit = F.coalesce(F.col("line").contains(keyword), F.lit(False))
    label = F.when(hit, "filter-print-processor").otherwise("filternot-print-processor")
    return df.select("log_offset", label.alias("label"), "line_key", "line")


def keyword_filter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines into those containing 'kafka' and the rest, labelled."""
    return keyword_labels(lines(spark, tables_dir, "line_key", "line"))


def tokens_with_length(df: DataFrame) -> DataFrame:
    """One (position, word, length) row per single-space token of each line."""
    return (df.select("log_offset", F.posexplode(split_tokens(F.col("line"))).alias("position", "word"))
              .select("log_offset", F.col("position").cast("int"), "word",
                      text_length(F.col("word")).cast("int").alias("length")))


def word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, length) for every space-separated token of every line."""
    return tokens_with_length(lines(spark, tables_dir, "line",
                                    where=F.col("line").isNotNull()))


def line_length_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-key each line by its text, with its length as the value."""
    df = lines(spark, tables_dir, "line", where=F.col("line").isNotNull())
    return df.select("log_offset", F.col("line").alias("new_key"),
                     text_length(F.col("line")).cast("int").alias("new_value"))


def upper_values(df: DataFrame) -> DataFrame:
    """The line upper-cased, alone and as upper(key + '---' + line)."""
    keyed = F.concat(or_null_text(F.col("line_key")), F.lit("---"), F.col("line"))
    return df.select("log_offset", upper_text(F.col("line")).alias("upper_value"),
                     upper_text(keyed).alias("keyed_value"))


def line_upper_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-case each line, alone and joined with its key."""
    return upper_values(lines(spark, tables_dir, "line_key", "line",
                              where=F.col("line").isNotNull()))


def line_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each record's key by its value."""
    df = lines(spark, tables_dir, "line")
    return df.select("log_offset", F.col("line").alias("key"), F.col("line").alias("value"))


def branch_and_merge(df: DataFrame) -> DataFrame:
    """First-match routing to four branches; Apache and default merge back."""
    tagged = records.route(df, [(name, F.col("line").contains(word))
                                for name, word in BRANCHES], default="default")
    value = F.when(F.col("branch") == "StreamUpperCase",
                   upper_text(F.col("line"))).otherwise(F.col("line"))
    return tagged.select("log_offset", "branch", value.alias("value"),
                         F.col("branch").isin(*MERGED_BRANCHES).alias("merged"))


def line_branch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route lines to named branches and merge two of them back."""
    return branch_and_merge(lines(spark, tables_dir, "line",
                                  where=F.col("line").isNotNull()))


def foreach_text(df: DataFrame) -> DataFrame:
    """The 'key:..., value:...' line each record hands to its side effect."""
    text = F.concat(F.lit("key:"), or_null_text(F.col("line_key")),
                    F.lit(", value:"), or_null_text(F.col("line")))
    return df.select("log_offset", text.alias("text"))


def line_foreach_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines as handed to a per-record side effect."""
    return foreach_text(lines(spark, tables_dir, "line_key", "line"))


def line_forward_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its value upper-cased, ready to publish."""
    df = lines(spark, tables_dir, "line_key", "line")
    return df.select("log_offset", F.col("line_key").alias("key"),
                     upper_text(F.col("line")).alias("value"))


# --- word counts -------------------------------------------------------------

def words(df: DataFrame, lower: bool = True) -> DataFrame:
    """One ``word`` row per single-space token (lower-cased if asked)."""
    text = lower_text(F.col("line")) if lower else F.col("line")
    return df.select(F.explode(split_tokens(text)).alias("word"))


def count_words(df: DataFrame, lower: bool = True) -> DataFrame:
    """(word, count) over lines; partial aggregation absorbs hot words."""
    return words(df, lower).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after lower-casing, single-space tokens."""
    return count_words(lines(spark, tables_dir, "line", where=F.col("line").isNotNull()))


def word_count_exact_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts keeping case."""
    return count_words(lines(spark, tables_dir, "line", where=F.col("line").isNotNull()),
                       lower=False)


def occurrences(df: DataFrame) -> DataFrame:
    """Word occurrences split on runs of ASCII white space, with positions."""
    return df.select("log_offset", F.posexplode(
        split_tokens(F.col("line"), ASCII_WHITESPACE)).alias("position", "word"))


# Bucket of the running counts in log offsets (a line holds many words), and
# lines whose words one task counts.
WORD_BUCKET = 1 << 16
TASK_LINES = 10_000


def running_counts(df: DataFrame, span: int = WORD_BUCKET) -> DataFrame:
    """For each occurrence, how often its word was seen so far in log order.

    Copies of a line give identical occurrences, which the scan drops in
    its own shuffle, so ``df`` may still hold redelivered copies. The number
    of tasks grows with the lines, so the memory of each stays the same.
    """
    parts = 1 + df.count() // TASK_LINES
    occ = occurrences(df.repartition(parts, "log_offset"))
    counted = scan.running_count(occ, ["word"], ["log_offset", "position"], "n",
                                 scan.offset_bucket(F.col("log_offset"), span),
                                 distinct_on=["log_offset", "position"],
                                 partitions=parts)
    return counted.select("log_offset", F.col("position").cast("int"), "word", "n")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-word occurrence numbers in arrival order."""
    from tidepool.sources.logs import read_log
    return running_counts(read_log(spark, tables_dir, TABLE, ["log_offset", "line"],
                                   where=F.col("line").isNotNull()))


def windowed_counts(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Exact-case word counts per tumbling window of ``log_time``."""
    tokens = df.select("log_time", F.explode(split_tokens(F.col("line"))).alias("word"))
    counts = window_counts(tokens, "word", "log_time", size)
    return counts.select("window_start", "window_end", "word", "count")


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final word counts per 10-second window."""
    return windowed_counts(lines(spark, tables_dir, "log_time", "line",
                                 where=F.col("line").isNotNull()))


def frequent_words(df: DataFrame, support: float = 0.002,
                   error: float = 0.001) -> DataFrame:
    """Most common lower-cased words with bounded-memory candidate search."""
    found = sketches.frequent_items(words(df), "word", support, error)
    return found.select(F.col("item").alias("word"), F.col("count").alias("est_count"))


def word_frequency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words (≥ 0.2% of tokens) with their counts."""
    return frequent_words(lines(spark, tables_dir, "line", where=F.col("line").isNotNull()))


# Reference SQL (DuckDB) stating what the jobs above return.  DuckDB maps
# 'ß' and 'ﬁ' to single upper-case characters and 'İ' to a plain 'i'; the
# replacements below spell out the full Unicode mappings the jobs use.
_UPPER = "upper(replace(replace({x}, 'ß', 'ss'), 'ﬁ', 'fi'))"
_LOWER = "lower(replace({x}, 'İ', 'i' || chr(775)))"
_SPACE_TOKENS = """(CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({x}, ' '), ' ') END)"""
_LINES = "(SELECT DISTINCT * FROM text_lines)"

NORMALIZED_LINES_SQL = f"""
SELECT log_offset, line_key, {_UPPER.format(x='line')} AS line
FROM {_LINES} WHERE line IS NOT NULL AND length(line) > 5
"""

KEYWORD_LABELS_SQL = f"""
SELECT log_offset, CASE WHEN contains(line, 'kafka') THEN 'filter-print-processor'
                        ELSE 'filternot-print-processor' END AS label, line_key, line
FROM {_LINES}
"""

TOKEN_LENGTHS_SQL = f"""
SELECT log_offset, CAST(pos - 1 AS INTEGER) AS position, tokens[pos] AS word,
       CAST(length(tokens[pos]) AS INTEGER) AS length
FROM (SELECT log_offset, {_SPACE_TOKENS.format(x='line')} AS tokens
      FROM {_LINES} WHERE line IS NOT NULL) t,
     range(1, len(tokens) + 1) r(pos)
"""

LINE_LENGTHS_SQL = f"""
SELECT log_offset, line AS new_key, CAST(length(line) AS INTEGER) AS new_value
FROM {_LINES} WHERE line IS NOT NULL
"""

UPPER_VALUES_SQL = f"""
SELECT log_offset, {_UPPER.format(x='line')} AS upper_value,
       {_UPPER.format(x="(coalesce(line_key, 'null') || '---' || line)")} AS keyed_value
FROM {_LINES} WHERE line IS NOT NULL
"""

REKEYED_LINES_SQL = f"SELECT log_offset, line AS key, line AS value FROM {_LINES}"

BRANCHED_LINES_SQL = f"""
SELECT log_offset, branch,
       CASE WHEN branch = 'StreamUpperCase' THEN {_UPPER.format(x='line')} ELSE line END AS value,
       branch IN ('Apache', 'default') AS merged
FROM (SELECT *, CASE WHEN contains(line, 'Apache') THEN 'Apache'
                     WHEN contains(line, 'Kafka') THEN 'Kafka'
                     WHEN contains(line, 'Stream') THEN 'StreamUpperCase'
                     ELSE 'default' END AS branch
      FROM {_LINES} WHERE line IS NOT NULL)
"""

FOREACH_TEXT_SQL = f"""
SELECT log_offset, 'key:' || coalesce(line_key, 'null') || ', value:' || coalesce(line, 'null')
       AS text FROM {_LINES}
"""

FORWARDED_LINES_SQL = f"""
SELECT log_offset, line_key AS key, {_UPPER.format(x='line')} AS value FROM {_LINES}
"""

LOWER_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({_SPACE_TOKENS.format(x=_LOWER.format(x='line'))}) AS word
  FROM {_LINES} WHERE line IS NOT NULL) GROUP BY word
"""

EXACT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({_SPACE_TOKENS.format(x='line')}) AS word
  FROM {_LINES} WHERE line IS NOT NULL) GROUP BY word
"""

_WS = "[ \\t\\n\\v\\f\\r]"
RUNNING_WORD_COUNTS_SQL = f"""
WITH t AS (
  SELECT log_offset, CASE WHEN line = '' THEN ['']
                          WHEN regexp_replace(line, '{_WS}+$', '') = '' THEN []::VARCHAR[]
                          ELSE regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''),
                                                     '{_WS}+') END AS tokens
  FROM {_LINES} WHERE line IS NOT NULL),
o AS (SELECT log_offset, CAST(pos - 1 AS INTEGER) AS position, tokens[pos] AS word
      FROM t, range(1, len(tokens) + 1) r(pos))
SELECT log_offset, position, word,
       count(*) OVER (PARTITION BY word ORDER BY log_offset, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM o
"""

WINDOWED_WORD_COUNTS_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       word, count(*) AS count FROM (
  SELECT (epoch_us(log_time) // 10000000) * 10000000 AS ws,
         unnest({_SPACE_TOKENS.format(x='line')}) AS word
  FROM {_LINES} WHERE line IS NOT NULL) GROUP BY ws, word
"""


def count_records(counts: DataFrame) -> DataFrame:
    """Word counts as keyed binary records: UTF-8 key, 8-byte big-endian count."""
    from tidepool.sources.sinks import big_endian_long, keyed_records, utf8_bytes
    return keyed_records(counts, utf8_bytes(F.col("word")), big_endian_long(F.col("count")))


def sink_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as keyed binary records, read back.

    The output folder is overwritten as a whole, so a rerun leaves one
    record per word.
    """
    from tidepool.session import run_folder
    from tidepool.sources.sinks import write_table
    path = write_table(count_records(word_count(spark, tables_dir)), run_folder(spark, "sink_records"))
    return spark.read.schema("key binary, value binary").parquet(path)


def feed_activity_step(key, state, rows):
    """Per-feed fold: lines seen, words seen and the longest line so far.

    State is a tuple (lines, words, longest); one output row per record.
    """
    import pandas as pd
    lines_seen, words_seen, longest = state or (0, 0, 0)
    out_lines, out_words, out_longest = [], [], []
    for text_value in rows["line"]:
        lines_seen += 1
        n_words = len(text_value.split(" ")) if text_value else 0
        words_seen += n_words
        longest = max(longest, len(text_value) if text_value else 0)
        out_lines.append(lines_seen)
        out_words.append(words_seen)
        out_longest.append(longest)
    out = pd.DataFrame({"line_key": rows["line_key"], "log_offset": rows["log_offset"],
                        "lines_seen": out_lines, "words_seen": out_words,
                        "longest_line": out_longest})
    return (lines_seen, words_seen, longest), out


FEED_ACTIVITY_SCHEMA = ("line_key string, log_offset bigint, lines_seen bigint, "
                        "words_seen bigint, longest_line bigint")


def process_with_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a caller-style stateful fold over each feed's lines in log order.

    The fold (``feed_activity_step``) keeps per-feed counts of lines and
    words and the longest line, emitting the state after each record.
    """
    from tidepool.operators.state import process_with_state as run_state
    df = lines(spark, tables_dir, "line_key", "line", where=F.col("line_key").isNotNull())
    return run_state(df, "line_key", ["log_offset"], feed_activity_step, FEED_ACTIVITY_SCHEMA)


def publish_normalized(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the upper-cased lines and report records read and kept as run metrics.

    Metrics are collected with ``observe`` while the write runs, so the
    input is read once.
    """
    from pyspark.sql import Observation
    from tidepool.sources.sinks import write_table
    read_obs, kept_obs = Observation("lines_read"), Observation("lines_kept")
    df = lines(spark, tables_dir, "line_key", "line").observe(
        read_obs, F.count(F.lit(1)).alias("read"))
    kept = normalize(df.where(F.col("line").isNotNull())).observe(
        kept_obs, F.count(F.lit(1)).alias("kept"))
    write_table(kept, out_dir)
    return {"read": read_obs.get["read"], "kept": kept_obs.get["kept"]}
