"""Scalar functions: tokens, case, masking, points, JSON decoding, byte codecs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidepool.functions.json import decode_json
from tidepool.functions.retail import mask_card, purchase_amount, reward_points
from tidepool.functions.text import ASCII_WHITESPACE, split_tokens, upper_text
from tidepool.sources.sinks import big_endian_long, decode_big_endian_long


def test_split_keeps_leading_and_inner_empties_drops_trailing(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), (" ",), (None,), ("x\ty z",)], "s string")
    got = [r[0] for r in df.select(split_tokens(F.col("s"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty", "z"]]


def test_split_on_white_space_runs(spark):
    df = spark.createDataFrame([("\t a \n b  ",), ("  ",), ("hello kafka",)], "s string")
    got = [r[0] for r in df.select(split_tokens(F.col("s"), ASCII_WHITESPACE)).collect()]
    assert got == [["", "a", "b"], [], ["hello", "kafka"]]


def test_upper_uses_full_unicode_mappings(spark):
    df = spark.createDataFrame([("straße ﬁx",)], "s string")
    assert df.select(upper_text(F.col("s"))).first()[0] == "STRASSE FIX"


def test_card_mask_and_points(spark):
    # Card numbers are made up for the test.
    rows = [("1234-5678-9012-3456", 1, 9.9), ("1234567890123456", 1, 49999.0), ("12", 2, 1000.0),
            (None, None, 5.0), ("abcd", -1, 2.5)]
    df = spark.createDataFrame(rows, "card string, q int, price double")
    got = df.select(mask_card(F.col("card")),
                    reward_points(purchase_amount(F.col("price"), F.col("q")))).collect()
    assert [tuple(r) for r in got] == [("XXXX-XXXX-XXXX-3456", 9), ("XXXX-XXXX-XXXX-3456", 49999),
                                       (None, 2000), (None, 0), ("XXXX-XXXX-XXXX-abcd", -2)]


def test_shot_json_statuses(spark):
    # Payloads, including the broken ones, are made up for the test.
    payloads = ['{"playerName":"Max","score":6}', '{"playerName":"Max"}',
                '{"playerName":"Max","score":6,"x":1}', '{bad', '', None, 'null', ' null ',
                '{"playerName":"Max","score":"1"}', '[1]', '{"playerName":5,"score":1}',
                '{"playerName":"Max","score":6.5}']
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    got = [tuple(r) for r in df.select(decode_json(F.col("v"), [("playerName", "string"),
                                                              ("score", "int")]).alias("d"))
           .select("d.*").collect()]
    assert got == [("ok", "Max", 6), ("ok", "Max", None), ("ok", "Max", 6),
                   ("rejected", None, None), ("rejected", None, None),
                   ("deleted", None, None), ("deleted", None, None), ("deleted", None, None),
                   ("rejected", None, None), ("rejected", None, None),
                   ("rejected", None, None), ("rejected", None, None)]


def test_dates_as_iso_text_or_epoch_millis(spark):
    payloads = ['{"purchaseDate":1704067200000}', '{"purchaseDate":"2024-01-01T00:00:00.000+00:00"}',
                '{"purchaseDate":"2024-01-01T01:00:00.000+01:00"}', '{"purchaseDate":"1704067200000"}',
                '{"purchaseDate":"2024-01-01T00:00:00"}', '{"purchaseDate":null}']
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    got = [tuple(r) for r in df.select(decode_json(F.col("v"), [("purchaseDate", "timestamp")])
                                       .alias("d")).select("d.*").collect()]
    instant = datetime(2024, 1, 1)
    assert [g[0] for g in got] == ["ok", "ok", "ok", "rejected", "rejected", "ok"]
    assert [g[1] for g in got[:3]] == [instant, instant, instant]
    assert got[5][1] is None


def test_big_endian_long_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (258,), (-1,), (2**62,)], "n bigint")
    got = df.select(F.hex(big_endian_long(F.col("n"))).alias("h"),
                    decode_big_endian_long(big_endian_long(F.col("n"))).alias("back")).collect()
    assert [r.h for r in got] == ["0000000000000000", "0000000000000001", "0000000000000102",
                                  "FFFFFFFFFFFFFFFF", "4000000000000000"]
    assert [r.back for r in got] == [0, 1, 258, -1, 2**62]


def test_timestamps_are_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    ts = spark.sql("SELECT timestamp'2024-01-01 00:00:00' AS t").first()[0]
    assert ts == datetime(2024, 1, 1) or ts == datetime(2024, 1, 1, tzinfo=timezone.utc)
