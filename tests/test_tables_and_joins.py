"""Changelog tables and joins on the small worked cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidepool.operators import joins, tables
from tidepool.plans import employees, users

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def test_snapshot_latest_value_and_delete(spark):
    df = spark.createDataFrame([("alex", "wang", 1, False), ("alex", "wu", 2, False)],
                               "k string, v string, seq bigint, deleted boolean")
    snap = tables.snapshot(df, ["k"], "seq", ["k", "v"])
    assert [tuple(r) for r in snap.select("k", "v").collect()] == [("alex", "wu")]
    more = df.unionByName(spark.createDataFrame([("alex", None, 3, True)], df.schema))
    assert tables.snapshot(more, ["k"], "seq", ["k", "v"]).count() == 0


def employee_log(spark, rows):
    schema = ("log_offset bigint, log_time timestamp, empNo string, employee struct<empNo:string,"
              " name:string, department:string, age:int, salary:double, title:string>")
    return spark.createDataFrame([(i, at(i), r[0], r) if r[1] is not None else (i, at(i), r[0], None)
                                  for i, r in enumerate(rows)], schema)


SAMPLE = [("E1001", "Tom", "IT", 25, 5000.0, "Software Engineer"),
          ("E1002", "Alex", "HR", 30, 100001.0, "HR"),
          ("E1003", "Jina", "Security", 67, 100001.0, "Security")]


def titles(spark, rows):
    cl = employees.titles_changelog(employees.changes(employee_log(spark, rows)))
    snap = tables.snapshot(cl, ["empNo"], "log_offset", ["empNo", "log_offset", *employees.FIELDS])
    return [(r.empNo, r.title) for r in snap.collect()], cl


def test_titles_banded_and_leaving_the_filter_deletes(spark):
    got, _ = titles(spark, SAMPLE)
    assert got == [("E1001", "MEDIUM Software Engineer")]
    promoted = SAMPLE + [("E1001", "Tom", "IT", 65, 10000.0, "Software Engineer")]
    assert titles(spark, promoted)[0] == [("E1001", "Senior Software Engineer")]
    moved = promoted + [("E1001", "Tom", "HR", 65, 10000.0, "Software Engineer")]
    got, cl = titles(spark, moved)
    assert got == []
    last = cl.orderBy(F.desc("log_offset")).first()
    assert last.deleted and last.title is None


def test_group_count_retracts_old_group(spark):
    moved = SAMPLE + [("E1001", "Tom", "HR", 65, 10000.0, "Software Engineer")]
    counts = employees.department_counts(employees.changes(employee_log(spark, moved)))
    assert sorted(map(tuple, counts.collect())) == [("HR", 2), ("IT", 0), ("Security", 1)]
    changes = employees.count_changes(employees.changes(employee_log(spark, moved)), span=2)
    final = {}
    for r in changes.orderBy("log_offset", "delta").collect():
        final[r.department] = r["count"]
    assert final == {"HR": 2, "IT": 0, "Security": 1}


def test_history_valid_to_is_next_change(spark):
    rows = SAMPLE + [("E1001", "Tom", "IT", 26, 5000.0, "Lead"), ("E1001", None, None, None, None, None)]
    hist = employees.history(employees.changes(employee_log(spark, rows)), span=1)
    got = sorted((r.empNo, r.valid_from, r.valid_to, r.current) for r in hist.collect())
    assert got == [("E1001", 0, 3, False), ("E1001", 3, 4, False), ("E1002", 1, None, True),
                   ("E1003", 2, None, True)]


def name_address(spark, names, addresses):
    schema = "log_offset bigint, log_time timestamp, userKey string, value string"
    n = spark.createDataFrame([(i, at(t), k, v) for i, (k, t, v) in enumerate(names)], schema)
    a = spark.createDataFrame([(100 + i, at(t), k, v) for i, (k, t, v) in enumerate(addresses)],
                              schema)
    return n, a


def test_interval_join_bounds_inclusive(spark):
    n, a = name_address(spark, [("001", 1, "Zhang San")], [("001", 61, "Beijing")])
    assert [r.value for r in users.pair_changes(n, a).collect()] == ["Zhang San Beijing"]
    n, a = name_address(spark, [("001", 1, "Zhang San")], [("001", 62, "Beijing")])
    assert users.pair_changes(n, a).count() == 0
    left = users.pair_changes(n, a, how="left").collect()
    assert [(r.value, r.right_offset) for r in left] == [("Zhang San null", None)]


def test_interval_join_across_bucket_edges(spark):
    names = [("k", t, f"n{t}") for t in (0, 59.5, 60, 119.999, 180)]
    addrs = [("k", t, f"a{t}") for t in (0.5, 60, 120, 240.0)]
    n, a = name_address(spark, names, addrs)
    got = sorted(r.value for r in users.pair_changes(n, a).collect())
    want = sorted(f"n{x} a{y}" for _, x, _ in names for _, y, _ in addrs if abs(x - y) <= 60)
    assert got == want


def test_as_of_join_never_sees_the_future(spark):
    n, _ = name_address(spark, [("Li", t, "Li") for t in (0, 20, 40, 60)], [])
    a = spark.createDataFrame([(100, at(10), "Li", "Beijing"), (101, at(30), "Li", "Berlin"),
                               (102, at(50), "Li", None)],
                              "log_offset bigint, log_time timestamp, userKey string, value string")
    a = a.withColumn("deleted", F.col("value").isNull())
    left = users.enrich_names(n, a, keep_missing=True).orderBy("log_offset").collect()
    assert [r.value for r in left] == ["Li come from N/A", "Li come from Beijing",
                                       "Li come from Berlin", "Li come from N/A"]
    inner = users.enrich_names(n, a, keep_missing=False).orderBy("log_offset").collect()
    assert [r.value for r in inner] == ["Li come from Beijing", "Li come from Berlin"]


def test_as_of_join_ties_and_buckets(spark):
    events = spark.createDataFrame([("k", at(t), i) for i, t in enumerate([0, 3600, 7200.5, 9000])],
                                   "userKey string, log_time timestamp, log_offset bigint")
    changes = spark.createDataFrame(
        [("k", at(3600), 10, "x", False), ("k", at(3600), 11, "y", False), ("k", at(7200), 12, None, True)],
        "userKey string, log_time timestamp, log_offset bigint, value string, deleted boolean")
    got = joins.as_of_join(events, changes, "userKey", "log_time", "log_offset", "value",
                           "deleted", "addr", bucket_seconds=60).orderBy("log_offset").collect()
    assert [r.addr for r in got] == [None, "y", None, None]


def test_table_join_of_current_states(spark):
    cl = spark.createDataFrame([("Li", "Li"), ("Wu", "Wu")], "userKey string, name string")
    ad = spark.createDataFrame([("Li", "Berlin")], "userKey string, address string")
    assert [tuple(r) for r in joins.table_join(cl, ad, ["userKey"]).collect()] == [("Li", "Li", "Berlin")]


def test_filter_not_changelog_is_the_complement(spark):
    cl = spark.createDataFrame([("a", 1, False, "IT"), ("a", 2, False, "HR"), ("b", 3, False, None),
                                ("c", 4, True, None)],
                               "k string, seq bigint, deleted boolean, d string")
    keep = tables.filter_changelog(cl, F.col("d") == "IT", ["d"])
    drop = tables.filter_not_changelog(cl, F.col("d") == "IT", ["d"])
    got = {r.seq: (r.deleted, s.deleted) for r, s in zip(keep.orderBy("seq").collect(),
                                                         drop.orderBy("seq").collect())}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, True)}


def test_join_changelog_worked_case(spark):
    schema = "log_offset bigint, log_time timestamp, userKey string, value string"
    n = spark.createDataFrame([(1, at(0), "Li", "Li"), (2, at(30), "Li", None)], schema)
    a = spark.createDataFrame([(10, at(10), "Li", "Beijing"), (11, at(20), "Li", "Berlin")], schema)
    flag = lambda df: df.withColumn("deleted", F.col("value").isNull())
    got = users.join_changes(flag(n), flag(a)).orderBy("log_time").collect()
    assert [(r.deleted, r.value) for r in got] == [
        (True, None), (False, "Li come from Beijing"), (False, "Li come from Berlin"), (True, None)]


def test_join_changelog_ends_at_the_snapshot_join(spark, sf001):
    changes = users.name_address_join_changes(spark, sf001)
    last = {}
    for r in changes.orderBy("log_time", F.col("side"), "log_offset").collect():
        last[r.userKey] = r
    live = {k: r.value for k, r in last.items() if not r.deleted}
    current = {r.userKey: r.value for r in users.table_table_join(spark, sf001).collect()}
    assert live == current


def test_joins_match_brute_force_on_random_rows(spark):
    import random
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b"]
    names = [(i, rng.choice(keys), rng.randint(0, 1200) / 4, f"n{i}") for i in range(120)]
    addrs = [(1000 + i, rng.choice(keys), rng.randint(0, 1200) / 4,
              None if rng.random() < 0.2 else f"a{i}") for i in range(120)]
    schema = "log_offset bigint, userKey string, log_time timestamp, value string"
    n = spark.createDataFrame([(o, k, at(t), v) for o, k, t, v in names], schema)
    a = spark.createDataFrame([(o, k, at(t), v) for o, k, t, v in addrs], schema)

    pairs = sorted((no, ao) for no, nk, nt, _ in names for ao, ak, at_, av in addrs
                   if nk == ak and av is not None and abs(nt - at_) <= 60)
    live = a.where(F.col("value").isNotNull())
    got = sorted((r.left_offset, r.right_offset) for r in users.pair_changes(n, live).collect())
    assert got == pairs

    expected = {}
    for no, nk, nt, nv in names:
        seen = [(at_, ao, av) for ao, ak, at_, av in addrs if ak == nk and at_ <= nt]
        expected[no] = max(seen)[2] if seen else None
    table = a.withColumn("deleted", F.col("value").isNull())
    events = n.select("userKey", "log_time", "log_offset")
    for bucket in (1, 60, 100_000):
        got = {r.log_offset: r.addr for r in joins.as_of_join(
            events, table, "userKey", "log_time", "log_offset", "value", "deleted", "addr",
            bucket_seconds=bucket).collect()}
        assert got == expected, bucket
