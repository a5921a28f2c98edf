"""Removing lines that spread over many sites, by distinct-count sketches per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, written

MIN_SITES = 8
SKETCH_BITS = 10
# Three standard errors of a sketch with 2**SKETCH_BITS registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes of ``(line, site)`` rows whose line stands on at least ``min_sites`` distinct sites.

    One sketch per line merges across tasks, so a line on every page costs a
    task one small state. Only lines whose estimate lies within three
    standard errors of the threshold are counted exactly. Null sites don't count.
    """
    sketches = (lines.where("site is not null").groupBy("line")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
                .where(F.col("sites") >= min_sites * (1 - MARGIN)))
    sketches = written(sketches, "line-sketches")
    sure = sketches.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = sketches.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (lines.where("site is not null").join(near, "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(exact)


def remove_boilerplate(rows: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Drop cross-site boilerplate lines from ``text`` and add ``n_lines`` and ``n_removed``.

    A line is what stands between line feeds, compared without spaces around
    it; blank lines stay. A line is boilerplate if it stands on at least
    ``min_sites`` distinct values of ``source``, and goes whatever its share
    of the document. A page that is copied as a whole to many sites spreads
    its own lines as well: documents whose full text stands elsewhere too
    lose only lines that also stand in ``min_sites`` different texts, and a
    near-duplicate step judges the rest. All rows and other columns are kept,
    but for input columns named like the two added ones, which are replaced; a
    null text stays null. Repeated rows are treated alike.
    """
    rows = rows.drop("n_lines", "n_removed", "_doc", "_drop")
    text = F.coalesce("text", F.lit(""))
    cut = F.split(text, "\n")
    lines = (rows.select(F.xxhash64("doc_id", "text").alias("_doc"), F.xxhash64("text").alias("_text"),
                         F.col("source").alias("site"), F.posexplode(F.transform(cut, lambda line: F.trim(line))).alias("_at", "_line"))
             .select("_doc", "_text", "site", "_at", F.xxhash64("_line").alias("line"),
                     (F.col("_line") != "").alias("_filled")))
    lines = written(lines.distinct(), "lines")
    filled = lines.where("_filled")
    spread = written(spread_lines(filled.select("line", "site"), min_sites), "spread-lines")
    common = spread_lines(filled.join(spread, "line", "left_semi").select("line", F.col("_text").alias("site")),
                          min_sites).withColumn("_common", F.lit(2))
    # 1: on many sites; 2: in many texts as well.
    spread = spread.join(common, "line", "left").select("line", F.coalesce("_common", F.lit(1)).alias("_spread"))
    # Blank lines skip the join: they would all meet in one task.
    flagged = filled.join(spread, "line", "left").select(
        "_doc", "_at", F.coalesce("_spread", F.lit(0)).alias("_spread")).unionByName(
        lines.where("not _filled").select("_doc", "_at", F.lit(0).alias("_spread")))
    # Every document has a line 0.
    places = lines.where("_at = 0").select("_doc", "_text", "site")
    copied = places.groupBy("_text").agg(
        (F.min("_doc") != F.max("_doc")).alias("_docs"), (F.min("site") != F.max("site")).alias("_sites")).where(
        "_docs or _sites")
    copies = places.join(copied, "_text", "left_semi").select("_doc", F.lit(1).alias("_copied")).distinct()
    judged = (flagged.distinct().groupBy("_doc")
              .agg(F.max("_spread").alias("_most"),
                   F.array_sort(F.collect_list(F.struct("_at", "_spread")))["_spread"].alias("_flags"))
              .where("_most > 0").join(copies, "_doc", "left")
              .withColumn("_drop", F.transform("_flags", lambda f: f > F.coalesce("_copied", F.lit(0)))))
    marked = rows.withColumn("_doc", F.xxhash64("doc_id", "text")).join(
        judged.select("_doc", "_drop"), "_doc", "left")
    kept = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(cut, lambda line, at: ~F.get("_drop", at)), "\n"))
    return (marked.withColumns({"text": kept, "n_lines": F.size(cut),
                                "n_removed": F.coalesce(F.size(F.filter("_drop", lambda drop: drop)),
                                                        F.lit(0))})
            .drop("_doc", "_drop"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text free of lines that stand on many sources."""
    return remove_boilerplate(documents(spark, tables_dir)).select(
        "doc_id", "text", "n_lines", "n_removed")
