"""Player score jobs over ``shot_log`` (and raw shot records).

A player's count, best and last score are tracked over the first shots;
after ten shots the player is finished and nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.state import capped_scoreboard
from tidepool.sources.logs import read_log

TABLE = "shot_log"
CAP = 10
THRESHOLD = 8


def scoreboard(shots: DataFrame) -> DataFrame:
    """Scoreboard rows from shots with ``playerName``, ``log_offset``, ``score``.

    Deletes and null players are skipped before the fold.
    """
    board = capped_scoreboard(shots, "playerName", "log_offset", F.col("score"),
                              CAP, THRESHOLD)
    return board.select("playerName", "log_offset", "count", "best_score", "last_score")


def player_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, best and last score per player over the first ten shots."""
    shots = read_log(spark, tables_dir, TABLE,
                     ["log_offset", "playerName", F.col("shot.score").alias("score")],
                     where=F.col("playerName").isNotNull() & F.col("shot").isNotNull())
    return scoreboard(shots)


def shot_json_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoreboard over raw JSON shot records, decoded end to end."""
    from tidepool.plans import records
    return json_scoreboard(records.decoded_shots(spark, tables_dir))


def json_scoreboard(decoded: DataFrame) -> DataFrame:
    """Scoreboard rows from decoded shot records; only those with status ok count."""
    shots = (decoded.where((F.col("status") == "ok") & F.col("key").isNotNull())
             .select(F.col("key").alias("playerName"), "partition", "offset",
                     F.col("score")))
    board = capped_scoreboard(shots, "playerName", "offset", F.col("score"), CAP, THRESHOLD,
                              carry=["partition"])
    return board.select("playerName", "partition", "offset", "count", "best_score",
                        "last_score")


# Reference SQL (DuckDB) stating what the scoreboard returns.
SCOREBOARD_SQL = """
WITH s AS (SELECT DISTINCT log_offset, playerName, coalesce(shot.score, 0) AS score
           FROM shot_log WHERE playerName IS NOT NULL AND shot IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY playerName ORDER BY log_offset) AS count,
             max(score) OVER (PARTITION BY playerName ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_score
      FROM s)
SELECT playerName, log_offset, CAST(count AS INTEGER) AS count,
       CAST(best_score AS INTEGER) AS best_score, CAST(score AS INTEGER) AS last_score
FROM r WHERE count <= 10 AND best_score > 8
"""
