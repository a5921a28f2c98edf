"""Removing byte strings that repeat anywhere in a corpus, by prefix-free parsing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, written
from tidepool.llm.texts import BASE, BASE_INVERSE, BYTE_VALUES, mix, powers, slices, text_bytes

LENGTH = 200
TRIGGER = 40
# Hashed strings compared in one task, about.
BUCKET = 1_000_000


def rolling(data: np.ndarray) -> np.ndarray:
    """Sums of which `spans_hash` makes the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def spans_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = powers(BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def phrases(data: np.ndarray, at: np.ndarray, length: int = LENGTH, trigger: int = TRIGGER):
    """Parse texts into phrases at the least rolling hash within reach.

    Every string of ``length`` bytes belongs to the trigger of least hash in
    it, so equal strings belong to equal triggers wherever they stand. A
    phrase is the run of successive strings with one trigger. Returns, per phrase,
    the trigger's hash, the hash of the phrase's bytes, its first string, its
    number of strings, and whether its trigger occurs twice within reach, in
    which case the phrase may repeat parts of itself.
    """
    last = at[1:] - length
    if not len(data) or last.max(initial=-1) < at[0]:
        return [np.zeros(0, np.int64)] * 5
    sums = rolling(data)
    n = len(data) - trigger + 1
    starts = np.arange(n)
    grams = spans_hash(sums, starts, starts + trigger)
    reach = length - trigger + 1
    least, width = grams, 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
    owner_end = np.repeat(at[1:], np.diff(at))[:len(least)]
    whole = np.arange(len(least)) + length <= owner_end
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    # Texts that follow each other without a gap, as with length 1, start anew.
    new[at[:-1][at[:-1] < len(new)]] = whole[at[:-1][at[:-1] < len(new)]]
    first = np.flatnonzero(new)
    count = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
    final = first + count - 1
    views = np.lib.stride_tricks.sliding_window_view(grams, reach)
    twice = np.zeros(len(first), dtype=bool)
    for i in range(0, len(first), 4096):
        part = slice(i, i + 4096)
        own = least[first[part], None]
        leftmost = first[part] + (views[first[part]] == own).argmax(axis=1)
        rightmost = final[part] + reach - 1 - (views[final[part]][:, ::-1] == own).argmax(axis=1)
        twice[part] = leftmost != rightmost
    return (least[first].view(np.int64), spans_hash(sums, first, final + length).view(np.int64),
            first, count, twice)


def _per_text(at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text each position is in, and its place there."""
    owner = np.searchsorted(at, first, side="right") - 1
    return owner, first - at[owner]


def parsed(rows: DataFrame, length: int, trigger: int) -> DataFrame:
    """All phrases of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                mark, phrase, first, count, twice = phrases(data, at, length, trigger)
                owner, place = _per_text(at, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark, pa.int64()), pa.array(phrase, pa.int64()),
                     part.column("text_key").take(pa.array(owner)), pa.array(place, pa.int64()).cast(pa.int32()),
                     pa.array(count, pa.int64()).cast(pa.int32()), pa.array(twice.astype(bool))],
                    ["mark", "phrase", "text_key", "first", "strings", "twice"])

    return rows.select("text", "text_key").mapInArrow(
        run, "mark long, phrase long, text_key long, first int, strings int, twice boolean")


def compressed(rows: DataFrame) -> DataFrame:
    """Texts as compressed bytes, for a shuffle of half the size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                packed = [codec.compress(data[a:b], asbytes=True) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(at), pa.int64()),
                     pa.array(packed, pa.binary())], ["doc_id", "text_key", "n_bytes", "packed"])

    return rows.select("doc_id", "text_key", "text").mapInArrow(
        run, "doc_id long, text_key long, n_bytes long, packed binary")


def unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for packed, size in zip(batch.column("packed"), batch.column("n_bytes").to_pylist()):
        yield np.frombuffer(codec.decompress(packed.as_buffer(), decompressed_size=size), np.uint8)


def stretches(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    """First strings and numbers of strings of a row's stretches; none for null."""
    own = column[row]
    if not own.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, strings = own.values.flatten()
    return first.to_numpy().astype(np.int64), strings.to_numpy().astype(np.int64)


def repeated_strings(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Stretches ``(text_key, first, strings)`` of strings that occur twice in the stretches ``open``.

    Strings travel as packed hashes, dealt into buckets by hash.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys, places = [], [], []
            for i, data in enumerate(unpacked(batch)):
                first, count = stretches(batch.column("open"), i)
                starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                found.append(spans_hash(rolling(data), starts, starts + length))
                keys.append(np.full(len(starts), batch.column("text_key")[i].as_py()))
                places.append(starts.astype(np.int32))
            found, keys, places = map(np.concatenate, (found, keys, places))
            bucket = (found % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            own, edges = np.unique(bucket[order], return_index=True)
            parts = [order[a:b] for a, b in zip(edges, [*edges[1:], len(order)])]
            codec = pa.Codec("zstd")
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array([found[p].tobytes() for p in parts], pa.binary()),
                 *(pa.array([codec.compress(x[p].tobytes(), asbytes=True) for p in parts], pa.binary())
                   for x in (keys, places))],
                ["bucket", "strings", "keys", "places"])

    def twice(group: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        packed = group.column("strings").to_pylist()
        strings = np.frombuffer(b"".join(packed), np.uint64)
        keys, places = (np.concatenate([
            np.frombuffer(codec.decompress(x, decompressed_size=len(p) // 8 * width), kind)
            for x, p in zip(group.column(c).to_pylist(), packed)])
            for c, kind, width in (("keys", np.int64, 8), ("places", np.int32, 4)))
        order = np.argsort(strings, kind="stable")
        same = strings[order][1:] == strings[order][:-1]
        again = np.zeros(len(strings), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        return pa.table({"text_key": keys[again], "first": places[again],
                         "strings": np.ones(again.sum(), dtype=np.int32)})

    return (texts.select("text_key", "n_bytes", "packed", "open")
            .mapInArrow(hashes, "bucket long, strings binary, keys binary, places binary")
            .groupBy("bucket").applyInArrow(twice, "text_key long, first int, strings int"))


def remove_repeats(rows: DataFrame, length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id``, ``kept`` (the bytes left, in order), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs) per row of
    ``(doc_id, text)``. Strings are judged on the input, overlaps and the same
    document included, and never cross documents.

    Texts are parsed into phrases at rolling-hash triggers. The dictionary of
    distinct phrases settles most of the corpus: a phrase that occurs twice
    repeats whole, and one whose trigger stands in no other phrase doesn't
    repeat at all. Only the rest, phrases that share a trigger but
    differ, are compared string by string, once per distinct
    phrase. A null text is empty; repeated rows repeat each other.
    """
    rows = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("doc_id", "text"))
    # Most phrases are settled by their trigger, which stands nowhere else.
    found = parsed(rows, length, trigger)
    live = written(found.groupBy("mark").agg(F.count("*").alias("n"), F.max("twice").alias("again"))
                   .where("n > 1 or again").select("mark"), "triggers")
    found = written(found.join(live, "mark").withColumn("id", F.xxhash64("text_key", "first")), "phrases")
    dictionary = written(found.groupBy("mark", "phrase").agg(
        F.count("*").alias("times"), F.min("id").alias("one"), F.max("twice").alias("twice")), "dictionary")
    shared = dictionary.groupBy("mark").agg((F.count("*") > 1).alias("shared"))
    judged = dictionary.join(shared, "mark").select(
        "mark", "phrase", "times", "one", (F.col("shared") | F.col("twice")).alias("open"))
    marked = written(found.drop("twice").join(judged, ["mark", "phrase"]).select(
        "text_key", "first", "strings", (F.col("times") > 1).alias("sure"),
        (F.col("open") & (F.col("id") == F.col("one"))).alias("open")).where("sure or open"), "marked")

    stretch = F.struct("first", "strings")
    asked = marked.where("open").groupBy("text_key").agg(F.collect_list(stretch).alias("open"))
    total = marked.where("open").agg(F.coalesce(F.sum("strings"), F.lit(0))).first()[0]
    partial = repeated_strings(compressed(rows).join(asked, "text_key"), length, total // BUCKET + 1)
    spans = (marked.where("sure").select("text_key", "first", "strings").unionByName(partial)
             .groupBy("text_key").agg(F.collect_list(stretch).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for i, data in enumerate(unpacked(batch)):
                first, strings = stretches(batch.column("spans"), i)
                gone = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(gone, first, 1)
                np.add.at(gone, first + strings - 1 + length, -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), batch.column("n_bytes"),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return compressed(rows).join(spans, "text_key", "left").select(
        "doc_id", "n_bytes", "packed", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that stand elsewhere are cut."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
