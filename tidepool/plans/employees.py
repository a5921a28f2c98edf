"""Employee changelog jobs over ``employee_changes``.

The log is keyed by ``empNo``; a null ``employee`` is a delete.  A table
is the latest change per key with deletes applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import or_null_text
from tidepool.operators import scan, tables
from tidepool.schemas import EMPLOYEE_FIELDS
from tidepool.sources.logs import read_log, read_records

TABLE = "employee_changes"
FIELDS = [f for f in EMPLOYEE_FIELDS if f != "empNo"]
MAX_AGE = 65
DEPARTMENT = "IT"


def changes(df: DataFrame) -> DataFrame:
    """Flatten the log into a changelog: key, offset, ``deleted`` and the fields."""
    return (df.where(F.col("empNo").isNotNull())
              .select("empNo", "log_offset", "log_time",
                      F.col("employee").isNull().alias("deleted"),
                      *[F.col(f"employee.{f}").alias(f) for f in FIELDS]))


def changelog(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Employee changelog (copies dropped unless ``distinct=False``)."""
    reader = read_records if distinct else read_log
    return changes(reader(spark, tables_dir, TABLE,
                          ["log_offset", "log_time", "empNo", "employee"],
                          where=F.col("empNo").isNotNull()))


def current(cl: DataFrame) -> DataFrame:
    """Snapshot: latest version per employee, deletes applied."""
    return tables.snapshot(cl, ["empNo"], "log_offset", ["empNo", "log_offset", *FIELDS])


def table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees (copies collapse inside the aggregation)."""
    snap = current(changelog(spark, tables_dir, distinct=False))
    return snap.select("empNo", *FIELDS, "log_offset")


def day_end_versions(cl: DataFrame) -> DataFrame:
    """The last version of each employee on each day with a change: ``(empNo, day, department, salary)``.

    Both fields are null where the employee was deleted. Salaries keep ten
    decimal places, so that sums are exact; a missing one, or one that is no
    number below 1e20, is 0.
    """
    salary = F.coalesce(F.col("salary").try_cast("decimal(30,10)"), F.lit(0).cast("decimal(30,10)"))
    last = F.max(F.struct("log_time", "log_offset", "department", salary.alias("salary")))
    return (cl.groupBy("empNo", F.to_date("log_time").alias("day")).agg(last.alias("v"))
              .select("empNo", "day", "v.department", "v.salary"))


def daily_payroll(cl: DataFrame) -> DataFrame:
    """Headcount and payroll per department at the end of each day with any change.

    An employee's last version of a day adds to its department and takes the
    version before it out of its own. Sums of these steps run on over quiet
    days, so no row per employee and day is needed.
    """
    versions = day_end_versions(cl)
    # An employee has one row per day at most.
    before = Window.partitionBy("empNo").orderBy("day")
    steps = versions.select(
        "day", "department", "salary", F.lag("department").over(before).alias("old_department"),
        F.lag("salary").over(before).alias("old_salary")).select("day", F.inline(F.array(
            F.struct(F.lit(1).alias("sign"), "department", "salary"),
            F.struct(F.lit(-1).alias("sign"), F.col("old_department").alias("department"),
                     F.col("old_salary").alias("salary")))))
    # Days are few: they and the departments' daily sums fit into small windows.
    days = versions.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("place"), F.count("*").over(Window.partitionBy())
        .cast("int").alias("last"))
    by_day = Window.partitionBy("department").orderBy("place")
    sums = (steps.where(F.col("department").isNotNull()).groupBy("day", "department")
            .agg(F.sum("sign").alias("heads"), F.sum(F.col("sign") * F.col("salary")).alias("pay"))
            .join(days, "day")
            .select("department", "place", F.sum("heads").over(by_day).alias("headcount"),
                    F.sum("pay").over(by_day).alias("payroll"),
                    (F.coalesce(F.lead("place").over(by_day), F.col("last") + 1) - 1).alias("until")))
    return (sums.where("headcount > 0").withColumn("place", F.explode(F.sequence("place", "until")))
            .join(days, "place")
            .select("day", "department", "headcount", F.col("payroll").cast("double").alias("payroll")))


def department_payroll_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and payroll per department as of each day's end (copies collapse in the aggregation)."""
    return daily_payroll(changelog(spark, tables_dir, distinct=False))


def passes(df: DataFrame | None = None) -> Column:
    """Title filter: department exactly 'IT' and age ≤ 65 (null age as 0)."""
    return ((F.col("department") == DEPARTMENT)
            & (F.coalesce(F.col("age"), F.lit(0)) <= MAX_AGE))


def banded_title() -> Column:
    """Title prefixed by salary band; a null title reads 'null'."""
    salary = F.coalesce(F.col("salary"), F.lit(0.0))
    prefix = (F.when(salary >= 10000, "Senior ").when(salary >= 5000, "MEDIUM ")
               .otherwise("Junior "))
    return F.concat(prefix, or_null_text(F.col("title")))


def titles_changelog(cl: DataFrame) -> DataFrame:
    """Title-table changes: versions leaving the filter become deletes."""
    filtered = tables.filter_changelog(cl, passes(), FIELDS)
    return tables.map_live_values(filtered, {"title": banded_title()})


def employee_titles_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of the IT-title table, one change per record."""
    out = titles_changelog(changelog(spark, tables_dir))
    return out.select("empNo", "log_offset", "deleted", *FIELDS)


def employee_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current IT employees aged 65 or under, titles banded by salary."""
    cl = titles_changelog(changelog(spark, tables_dir, distinct=False))
    snap = tables.snapshot(cl, ["empNo"], "log_offset", ["empNo", "log_offset", *FIELDS])
    return snap.select("empNo", *FIELDS)


def history(cl: DataFrame, span: int = scan.OFFSET_BUCKET,
            distinct_on: list[str] | None = None) -> DataFrame:
    """Version history: each version with the offsets it was current between.

    ``valid_to`` is the offset of the key's next change, found with a
    reversed skew-safe scan (latest-before along descending offsets).
    """
    nxt = scan.last_before(cl, ["empNo"], [-F.col("log_offset")],
                           F.col("log_offset"), "valid_to",
                           -scan.offset_bucket(F.col("log_offset"), span),
                           distinct_on=distinct_on)
    return (nxt.where(~F.col("deleted"))
               .select("empNo", *FIELDS, F.col("log_offset").alias("valid_from"),
                       "valid_to", F.col("valid_to").isNull().alias("current")))


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee version history with validity offsets."""
    return history(changelog(spark, tables_dir, distinct=False), distinct_on=["log_offset"])


def department_counts(cl: DataFrame) -> DataFrame:
    """Live employees per department, 0 for departments that emptied.

    Departments come from every live version ever seen; counts from the
    snapshot.  Both sides are per-department aggregates.
    """
    seen = (cl.where(~F.col("deleted") & F.col("department").isNotNull())
              .groupBy("department").agg(F.lit(0).alias("_seen")))
    live = tables.group_count(current(cl), F.col("department"), "department")
    return (seen.join(live, "department", "left")
                .select("department", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
                        .alias("count")))


def table_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees per department."""
    return department_counts(changelog(spark, tables_dir, distinct=False))


def count_changes(cl: DataFrame, span: int = scan.OFFSET_BUCKET) -> DataFrame:
    """Department count changes: running count per department after each change."""
    deltas = tables.group_count_changes(cl, ["empNo"], "log_offset", F.col("department"),
                                        "department", span=span)
    return scan.running_sum(deltas, ["department"], ["log_offset", "delta"],
                            F.col("delta"), "count",
                            scan.offset_bucket(F.col("log_offset"), span))


# Reference SQL (DuckDB) stating what the jobs above return.
_CHANGES_SQL = """
(SELECT DISTINCT log_offset, empNo, employee IS NULL AS deleted, employee.name AS name,
        employee.department AS department, employee.age AS age,
        employee.salary AS salary, employee.title AS title
 FROM employee_changes WHERE empNo IS NOT NULL)
"""

EMPLOYEE_SNAPSHOT_SQL = f"""
SELECT empNo, name, department, age, salary, title, log_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY empNo ORDER BY log_offset DESC) AS rn
  FROM {_CHANGES_SQL}) WHERE rn = 1 AND NOT deleted
"""

_TITLE_SQL = """(CASE WHEN coalesce(salary, 0) >= 10000 THEN 'Senior '
                     WHEN coalesce(salary, 0) >= 5000 THEN 'MEDIUM ' ELSE 'Junior ' END
                || coalesce(title, 'null'))"""
_PASSES_SQL = "(NOT deleted AND department = 'IT' AND coalesce(age, 0) <= 65)"

EMPLOYEE_TITLES_SQL = f"""
SELECT empNo, name, department, age, salary, {_TITLE_SQL} AS title FROM (
  SELECT *, row_number() OVER (PARTITION BY empNo ORDER BY log_offset DESC) AS rn
  FROM {_CHANGES_SQL}) WHERE rn = 1 AND {_PASSES_SQL}
"""

EMPLOYEE_TITLE_CHANGES_SQL = f"""
SELECT empNo, log_offset, NOT coalesce({_PASSES_SQL}, false) AS deleted,
       CASE WHEN {_PASSES_SQL} THEN name END AS name,
       CASE WHEN {_PASSES_SQL} THEN department END AS department,
       CASE WHEN {_PASSES_SQL} THEN age END AS age,
       CASE WHEN {_PASSES_SQL} THEN salary END AS salary,
       CASE WHEN {_PASSES_SQL} THEN {_TITLE_SQL} END AS title
FROM {_CHANGES_SQL}
"""

EMPLOYEE_HISTORY_SQL = f"""
SELECT empNo, name, department, age, salary, title, log_offset AS valid_from,
       valid_to, valid_to IS NULL AS current FROM (
  SELECT *, lead(log_offset) OVER (PARTITION BY empNo ORDER BY log_offset) AS valid_to
  FROM {_CHANGES_SQL}) WHERE NOT deleted
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
WITH c AS {_CHANGES_SQL},
live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY empNo
                                                    ORDER BY log_offset DESC) AS rn FROM c)
         WHERE rn = 1 AND NOT deleted AND department IS NOT NULL),
depts AS (SELECT DISTINCT department FROM c WHERE NOT deleted AND department IS NOT NULL)
SELECT d.department, count(l.empNo) AS count
FROM depts d LEFT JOIN live l ON l.department = d.department GROUP BY d.department
"""


def offset_batches(cl: DataFrame, batches: int) -> list[DataFrame]:
    """The changelog cut into consecutive offset ranges of equal width; none if it is empty."""
    low, high = cl.agg(F.min("log_offset"), F.max("log_offset")).first()
    if low is None:
        return []
    width = (high - low) // batches + 1
    return [cl.where((F.col("log_offset") >= low + i * width) & (F.col("log_offset") < low + (i + 1) * width))
            for i in range(batches)]


def employee_table_merge(spark: SparkSession, tables_dir: str,
                         batches: int = 4) -> DataFrame:
    """Upsert the changelog batch by batch into a persistent employee table.

    The log is cut into ``batches`` consecutive offset ranges (from the
    observed offset bounds) and merged in order; the last batch is then
    applied again, and a resumed run merges only what follows the last
    applied offset; neither changes anything.  Returns the target's live
    rows after the last merge.
    """
    from tidepool.session import run_folder
    from tidepool.sources import ingest
    target = run_folder(spark, "employee_table_merge")
    cl = changelog(spark, tables_dir, distinct=False)
    consecutive = offset_batches(cl, batches)
    if not consecutive:
        return current(cl).select("empNo", *FIELDS, "log_offset")
    for batch in consecutive + consecutive[-1:]:
        ingest.merge_batch(spark, batch, target, ["empNo"], "log_offset", FIELDS)
    # A resumed run takes only changes after the last applied offset: none here.
    ingest.merge_since(spark, cl, target, ["empNo"], "log_offset", FIELDS)
    table = ingest.merged_table(spark, target)
    return table.where(~F.col("deleted")).select("empNo", *FIELDS, "log_offset")


def department_headcount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount per department after every employee change.

    Each change retracts the employee from the department of its previous
    live version and adds it to the new one; ``count`` is the department's
    running headcount after the change.  The last row per department
    equals ``table_group_count``.
    """
    out = count_changes(changelog(spark, tables_dir))
    return out.select("log_offset", "department", "delta",
                      F.col("count").cast("bigint").alias("count"))

DAILY_PAYROLL_SQL = """
with log as (select distinct log_offset, log_time, empNo, employee from employee_changes where empNo is not null),
days as (select distinct cast(log_time as date) as day from log),
versions as (
  select day, empNo, arg_max_null(employee, (log_time, log_offset)) as employee
  from days join log on log_time < day + interval 1 day group by day, empNo)
select day, employee.department as department, count(*) as headcount,
       sum(coalesce(employee.salary, 0)) as payroll
from versions where employee.department is not null group by all
"""
