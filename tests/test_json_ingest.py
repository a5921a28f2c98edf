"""Decoded raw records equal a plain Python decoding of the same bytes."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from tidepool.plans import records

SHOT = {"playerName": str, "score": int}
EMPLOYEE = {"empNo": str, "name": str, "department": str, "age": int, "salary": float,
            "title": str}
TRANSACTION = {"firstName": str, "lastName": str, "customerId": str, "creditCardNumber": str,
               "itemPurchased": str, "department": str, "quantity": int, "price": float,
               "purchaseDate": "date", "zipCode": str}


def _date(value):
    if isinstance(value, bool):
        raise ValueError
    if isinstance(value, int):
        return datetime.fromtimestamp(value / 1000, tz=timezone.utc).replace(tzinfo=None)
    if isinstance(value, str) and "T" in value and (value.endswith("Z") or value[-6] in "+-"):
        return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(
            timezone.utc).replace(tzinfo=None)
    raise ValueError


def decode(raw: bytes | None, fields: dict):
    if raw is None:
        return ("deleted", *[None] * len(fields))
    text = raw.decode("utf-8", errors="replace")
    if text.strip() == "null":
        return ("deleted", *[None] * len(fields))
    try:
        obj = json.loads(text)
    except ValueError:
        return ("rejected", *[None] * len(fields))
    if not isinstance(obj, dict):
        return ("rejected", *[None] * len(fields))
    out = []
    for name, kind in fields.items():
        value = obj.get(name)
        if value is None:
            out.append(None)
            continue
        try:
            if kind == "date":
                value = _date(value)
            elif kind is float:
                if isinstance(value, bool) or not isinstance(value, (int, float)):
                    raise ValueError
                value = float(value)
            elif kind is int:
                if isinstance(value, bool) or not isinstance(value, int):
                    raise ValueError
            elif not isinstance(value, kind):
                raise ValueError
        except ValueError:
            return ("rejected", *[None] * len(fields))
        out.append(value)
    return ("ok", *out)


CASES = [(records.json_ingest, "shoot", SHOT),
         (records.raw_employee_ingest, "employees", EMPLOYEE),
         (records.raw_transactions_ingest, "transactions", TRANSACTION)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,topic,fields", CASES, ids=[c[1] for c in CASES])
def test_decoding_matches_python(spark, folder, job, topic, fields):
    from tests.conftest import data_root
    tables_dir = f"{data_root()}/{folder}"
    raw = records.record_dedup(spark, tables_dir).where(f"topic = '{topic}'").collect()
    expected = {(r.partition, r.offset): decode(r.value, fields) for r in raw}
    got = {(r.partition, r.offset): tuple(r)[4:] for r in job(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:3]


def survey_decode(payload):
    if payload is None or not payload.strip():
        return ("rejected", None)
    try:
        arr = json.loads(payload)
    except ValueError:
        return ("rejected", None)
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return ("rejected", None)

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))
    return ("ok", [(text(e.get("questionId")), text(e.get("answer"))) for e in arr])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_ingest_matches_python(spark, folder):
    from tests.conftest import data_root
    from tidepool.plans import surveys
    tables_dir = f"{data_root()}/{folder}"
    raw = spark.read.parquet(f"{tables_dir}/survey_submissions.parquet").collect()
    expected = {r.submission_id: survey_decode(r.payload) for r in raw}
    got = {r.submission_id: (r.status, None if r.answers is None else
                             [(a.questionId, a.answer) for a in r.answers])
           for r in surveys.survey_ingest(spark, tables_dir).collect()}
    bad = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert not bad, bad[:3]


def test_statuses_follow_json_and_not_its_layout(spark):
    # Payloads made up for the test.
    cases = {
        '{"playerName": "Max", "score": 6}': "ok",
        '{"x":{"playerName":5},"playerName":"Max","score":1}': "ok",
        '\n {"playerName":"Max","score":6}\n': "ok",
        '{"playerName":"Max","playerName":"Mia","score":6}': "ok",
        '\nnull\n': "deleted",
        '{"playerName":"Max","score":6} xyz': "rejected",
        '{"playerName":"Max","score":6}, {}': "rejected",
        '] [': "rejected",
        '{"playerName": 5, "score": 6}': "rejected",
        '{"playerName": "Max", "score": "6"}': "rejected",
        '[1]': "rejected",
        '': "rejected",
    }
    from pyspark.sql import functions as F

    from tidepool.functions.json import decode_json
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = df.select("text", decode_json(F.col("text"), [("playerName", "string"), ("score", "int")])["status"])
    assert dict(map(tuple, got.collect())) == cases
    price = spark.createDataFrame([('{"price":"NaN"}',)], "text string")
    assert price.select(decode_json(F.col("text"), [("price", "double")])["status"]).first()[0] == "rejected"


def test_survey_payloads_are_arrays_whatever_the_layout(spark):
    from tidepool.plans.surveys import ingest
    # Payloads made up for the test.
    cases = ['\n[{"questionId":"1","answer":"A"}]', '[{"questionId":"1","questionId":"2","answer":"A"}]',
             '[{"questionId":"1","answer":"A"}] xyz', '[1]', '{}']
    df = spark.createDataFrame([(i, "1", c) for i, c in enumerate(cases)],
                               "submission_id long, template_id string, payload string")
    got = {r["submission_id"]: r["status"] for r in ingest(df).collect()}
    assert [got[i] for i in range(5)] == ["ok", "ok", "rejected", "rejected", "rejected"]
