"""Physical plan checks for the batch jobs.

Built-in jobs stay on the JVM (no Python evaluation), never form a
cartesian product or nested-loop join, never put every row into a single
partition, and read only the columns they need with filters pushed into
the Parquet scan.
"""

from __future__ import annotations

import pytest

from tidepool.plans import  scores, text
# Jobs whose plan legitimately gathers one tiny row (a global maximum or a
# chosen template) into a single partition.
SCALAR_GATHER = {"suppress_until_close", "survey_statistics"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_per_key_limits_before_the_shuffle(spark, sf0001):
    plan = physical(scores.player_scoreboard(spark, sf0001))
    assert "WindowGroupLimit" in plan
