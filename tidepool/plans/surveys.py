"""Questionnaire jobs: submission ingest and per-option statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import json_type, json_value
from tidepool.sources.logs import read_records, read_table

ANSWERS = "array<struct<questionId:string,answer:string>>"


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questionnaire submissions as they came in, copies dropped."""
    return read_records(spark, tables_dir, "survey_submissions", ["template_id", "payload"])


def ingest(df: DataFrame, *also: str | Column) -> DataFrame:
    """Submissions with status and typed answers, and the columns ``also``.

    A payload is rejected when null, empty, or not a JSON array of objects.
    Answer values are kept as text, in payload order, repeats included.
    """
    payload = F.col("payload")
    parsed = F.from_json(payload, ANSWERS)
    whole = json_value(payload)
    objects_only = F.forall(parsed, lambda a: a.isNotNull())
    ok = (F.coalesce(json_type(whole) == "ARRAY", F.lit(False)) & parsed.isNotNull()
          & F.coalesce(objects_only, F.lit(False)))
    return df.select("submission_id", "template_id",
                     F.when(ok, "ok").otherwise("rejected").alias("status"),
                     F.when(ok, parsed).alias("answers"), *also)


def survey_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed answer arrays keyed by template."""
    return ingest(submissions(spark, tables_dir))


def first_valid_template(templates: DataFrame) -> DataFrame:
    """The valid template with the smallest position (one row)."""
    return (templates.where(F.col("isValid")).orderBy("position").limit(1)
                     .select(F.col("templateId")))


def statistics(submissions: DataFrame, questions: DataFrame,
               template: DataFrame) -> DataFrame:
    """Respondents and per-option answer counts for the template in ``template``.

    A submission counts once per (question, option) it answered with that
    option; unknown codes and skipped questions count nowhere.  All sides
    are aggregated before joining, and the joins are on the template id.
    """
    ok = (submissions.where(F.col("status") == "ok")
                     .join(template, submissions["template_id"] == template["templateId"],
                           "left_semi"))
    total = ok.groupBy("template_id").agg(F.count(F.lit(1)).alias("totalNumber"))
    answered = (ok.select("submission_id", "template_id", F.explode("answers").alias("a"))
                  .select("submission_id", "template_id", "a.questionId",
                          F.col("a.answer").alias("option_value"))
                  .dropDuplicates()
                  .groupBy("template_id", "questionId", "option_value")
                  .agg(F.count(F.lit(1)).alias("count")))
    options = questions.join(template, questions["template_id"] == template["templateId"],
                             "left_semi")
    return (options.join(answered, ["template_id", "questionId", "option_value"], "left")
                   .join(total, "template_id", "left")
                   .select(F.col("template_id").alias("templateId"),
                           F.coalesce("totalNumber", F.lit(0)).cast("bigint").alias("totalNumber"),
                           "questionId", "question", "option_value", "option_label",
                           F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def survey_statistics(spark: SparkSession, tables_dir: str,
                      template_id: str | None = None) -> DataFrame:
    """Option counts for a template (by default the first valid one)."""
    subs = survey_ingest(spark, tables_dir)
    questions = read_table(spark, tables_dir, "survey_questions")
    if template_id is None:
        template = first_valid_template(read_table(spark, tables_dir, "survey_templates"))
    else:
        template = spark.range(1).select(F.lit(template_id).alias("templateId"))
    return statistics(subs, questions, template)


# Reference SQL (DuckDB): option counts for the first valid template.
FIRST_TEMPLATE_OPTION_COUNTS_SQL = """
WITH t AS (SELECT templateId FROM survey_templates WHERE isValid ORDER BY position LIMIT 1),
s AS (SELECT DISTINCT submission_id, template_id, payload FROM survey_submissions
      WHERE template_id = (SELECT templateId FROM t)
        AND json_valid(payload) AND json_type(payload) = 'ARRAY'
        AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json(payload) AS JSON[])) u(e)
                        WHERE json_type(e) <> 'OBJECT')),
a AS (SELECT DISTINCT submission_id, e ->> 'questionId' AS questionId,
             e ->> 'answer' AS option_value
      FROM s, unnest(CAST(json(payload) AS JSON[])) u(e)),
c AS (SELECT questionId, option_value, count(*) AS count FROM a GROUP BY ALL)
SELECT q.template_id AS templateId, (SELECT count(*) FROM s) AS totalNumber, q.questionId,
       q.question, q.option_value, q.option_label, coalesce(c.count, 0) AS count
FROM survey_questions q LEFT JOIN c USING (questionId, option_value)
WHERE q.template_id = (SELECT templateId FROM t)
"""


def publish_submissions(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Forward ok submissions keyed by template and quarantine rejected payloads."""
    from tidepool.sources.sinks import write_table
    raw = read_records(spark, tables_dir, "survey_submissions", ["template_id", "payload"])
    checked = ingest(raw).join(raw.select("submission_id", "payload"), "submission_id")
    ok = checked.where(F.col("status") == "ok").drop("payload", "status")
    rejected = checked.where(F.col("status") == "rejected").select(
        "submission_id", "template_id", "payload")
    return {"submissions": write_table(ok, f"{out_dir}/submissions"),
            "quarantine": write_table(rejected, f"{out_dir}/quarantine")}
