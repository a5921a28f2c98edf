"""Raw JSON streams: late copies, restarts, typed outputs and quarantine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import assert_same_frames
from tidepool.plans import records
from tidepool.schemas import TABLES
from tidepool.streaming import raw
from tidepool.streaming.sources import read_stream

LATE, EARLY = datetime(2024, 5, 2), datetime(2020, 1, 1)
# Invented purchases and shots; the card number is made up.
PURCHASE = (b'{"firstName":"Ada","lastName":null,"customerId":"c1","creditCardNumber":"1111-2222-3333-4444",'
            b'"itemPurchased":"mug","department":"coffee","quantity":2,"price":1500.5,'
            b'"purchaseDate":"2024-05-01T10:00:00.123Z","zipCode":"1"}')
FIRST = [("transactions", 0, 1, LATE, b"k", PURCHASE), ("transactions", 0, 2, LATE, b"\xff", b"{broken\xfe"),
         ("shoot", 0, 1, LATE, b"k", b'{"playerName":"Mo","score":3}'), ("shoot", 0, 2, LATE, b"\xff", b"{broken\xfe")]
# Copies of both kinds, and records that are years late.
SECOND = [FIRST[0], FIRST[1], FIRST[3], ("shoot", 0, 3, EARLY, None, b'{"playerName":"Al","score":4}'),
          ("transactions", 0, 3, EARLY, None, None)]


def fed(spark, folder, start):
    for rows in (FIRST, SECOND):
        spark.createDataFrame(rows, TABLES["raw_records"]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start(read_stream(spark, f"{folder}/in", "raw_records"), f"{folder}/out", f"{folder}/ck").awaitTermination()
    return f"{folder}/out"


def test_shots_are_decoded_once_and_rejected_ones_keep_their_bytes(spark, scratch_dir):
    out = fed(spark, scratch_dir, raw.decode_shots)
    shots = spark.createDataFrame([r for r in FIRST + SECOND if r[0] == "shoot"], TABLES["raw_records"]).distinct()
    assert_same_frames(raw.read_shots(spark, out), records.decoded(shots, records.SHOT_FIELDS).drop("value"))
    assert [tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r))
            for r in raw.read_rejected_shots(spark, out).collect()] == [("shoot", 0, 2, b"\xff", b"{broken\xfe")]


def test_retail_outputs_hold_each_purchase_once(spark, scratch_dir):
    out = fed(spark, scratch_dir, raw.run_retail)
    rows = {r["output"]: r for r in raw.read_retail(spark, out).collect()}
    assert raw.read_retail(spark, out).count() == len(rows)
    assert set(rows) == {"pattern", "reward", "purchases", "coffee"}
    assert rows["coffee"]["creditCardNumber"].endswith("4444") and "2222" not in rows["coffee"]["creditCardNumber"]
    assert (rows["reward"]["purchaseAmount"], rows["reward"]["rewardTotal"], rows["reward"]["price"]) == (3001.0, 0, None)
    assert rows["pattern"]["purchaseDate"] == rows["purchases"]["purchaseDate"] is not None
    kept = raw.read_records_of(spark, out, raw.QUARANTINE).collect()
    assert [(r["offset"], bytes(r["key"]), bytes(r["value"])) for r in kept] == [(2, b"\xff", b"{broken\xfe")]
    stored = raw.read_records_of(spark, out, raw.STORE).select(F.decode("value", "UTF-8")).collect()
    assert len(stored) == 1 and "2222" not in stored[0][0]
