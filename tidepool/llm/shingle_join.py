"""Linking documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.tables import documents, written
from tidepool.llm.texts import LOWER, mix, slices, text_bytes, word_hashes, word_spans

WORDS = 5
# Shingles of a document that are looked up before anything else, about.
PROBES = 48
LEAST_PROBES = 36
# Pairs of segments that index a set, at least, if it has that many.
SUBSETS = 200
# Rows of 16 bytes that may go to every task; more are joined by a shuffle.
MOST_SENT = 1_000_000
# Numbers of 64 bits in the map of chosen texts.
MARKS = 1 << 20
# Counts by which shingles are ordered, one for each hash value.
COUNTS = 1 << 20
# Bits of the map that rules out pairs before their sets are read.
BITMAP = 512
# Bits in which the maps of x and y differ: no more than their sets differ in shingles.
DIFFERING = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(BITMAP // 64))
STEP = np.uint64(0xD6E8FEB86659FD93)

# Upper sizes of the size bands: partners of a set lie in its own band or one beside it.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 4 // 3))
BANDS = np.array(BANDS)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed 5-word shingles of each text, as sorted 63-bit numbers.

    ASCII letters are lower-cased. A text of fewer words has one shingle of
    all of them; a text without words, or null, has none.
    """
    data, at = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, at)
    words = word_hashes(data, starts, ends)
    edges = np.searchsorted(starts, at)
    shingles = np.zeros(len(words), dtype=np.uint64)
    for j in range(WORDS):
        shingles[:len(words) - j] = shingles[:len(words) - j] * STEP + words[j:]
    shingles = (mix(shingles) >> np.uint64(1)).astype(np.int64)
    found = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= WORDS:
            found.append(np.unique(shingles[a:b - WORDS + 1]))
        else:
            whole = np.zeros(1, dtype=np.uint64)
            for word in words[a:b]:
                whole = whole * STEP + word
            found.append((mix(whole) >> np.uint64(1)).astype(np.int64)[:b - a])
    return found


def probe_edges(bands: np.ndarray) -> np.ndarray:
    """Shingles below these numbers are the probes of a set in each band."""
    smallest = BANDS[np.maximum(bands - 1, 0)] + 1
    return (np.minimum(1.0, PROBES / smallest) * (2**63 - 1025)).astype(np.int64)


def summaries(rows: DataFrame) -> DataFrame:
    """Per row: its set's size, identity and the shingles it offers as probes.

    A set offers what a partner in the band below may probe, too.
    """
    schema = ("doc_id long, text_key long, set_id long, n_shingles long, edge long, "
              "offered array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                bands = np.searchsorted(BANDS, np.maximum(sizes, 1))
                edges, wider = probe_edges(bands), probe_edges(np.maximum(bands - 1, 0))
                ids = mix(np.array([mix(s.view(np.uint64)).sum() for s in sets], dtype=np.uint64)
                          + sizes.astype(np.uint64)).view(np.int64)
                offered = [s[:np.searchsorted(s, w)] for s, w in zip(sets, wider)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(ids), pa.array(sizes),
                     pa.array(edges), pa.array(offered, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "set_id", "n_shingles", "edge", "offered"])

    return rows.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(run, schema)


def sets_with_company(found: DataFrame) -> DataFrame:
    """One document per distinct set that may have a partner.

    At similarity 0.75, at least three quarters of a set's shingles stand in
    its partner. Of about 32 probes drawn by hash, a set is passed over only
    if fewer than a quarter stand in any other set: the chance of that for a
    set with a partner is below 1 in 10 million. Sets with few probes all stay.
    """
    sets = written(found.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key", "edge", "offered")).alias("one")).select("set_id", "one.*"), "sets")
    # Dealt by shingle once: both uses read all columns and state the same filter, so Spark shares the shuffle.
    offers = (sets.select("set_id", "edge", F.explode("offered").alias("shingle"))
              .where("set_id is not null and shingle is not null")
              .select("set_id", "shingle", (F.col("shingle") < F.col("edge")).alias("probe")).repartition("shingle"))
    shared = (offers.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"),
                                            F.max("probe").alias("probed"))
              .where("a <> b and probed").select("shingle"))
    known = (offers.join(shared, "shingle")
             .groupBy("set_id").agg(F.count_if("probe").alias("known")))
    # Probes are counted before the join, which then moves no lists.
    probes = F.size(F.filter("offered", lambda s: s < F.col("edge")))
    return (sets.select("set_id", "doc_id", "text_key", probes.alias("probes")).join(known, "set_id", "left")
            .where((F.col("probes") < LEAST_PROBES) | (F.coalesce("known", F.lit(0)) * 3 >= F.col("probes")))
            .select("set_id", "doc_id", "text_key"))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A map in which each shingle flips one bit, as 64-bit numbers."""
    flipped = np.bincount(shingles % BITMAP, minlength=BITMAP) % 2
    return np.packbits(flipped.astype(np.uint8)).view(np.int64)


def bitmaps(maps: list[np.ndarray]) -> pa.Array:
    """One list for each map."""
    offsets = pa.array(np.arange(len(maps) + 1) * (BITMAP // 64), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(maps)))


def maybe_chosen(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``texts`` whose ``text_key`` may be among the chosen ones; few others stay.

    The chosen keys set bits in a map of ``MARKS`` numbers at most, which goes
    to every task. So the texts of other documents needn't be moved to find out.
    """
    def place(key: str) -> Column:
        return F.shiftrightunsigned(key, 6).bitwiseAND(F.lit(MARKS - 1))

    def bit(key: str) -> Column:
        return F.expr(f"shiftleft(1L, cast({key} & 63 as int))")

    marks = chosen.groupBy(place("text_key").alias("place")).agg(F.bit_or(bit("text_key")).alias("marked"))
    return texts.join(F.broadcast(marks), (place("text_key") == F.col("place"))
                      & (F.col("marked").bitwiseAND(bit("text_key")) != 0), "left_semi")


def shingles_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(set_id, n, bits, shingles)`` of the chosen documents, from their whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), pa.array([len(x) for x in found]), bitmaps([bitmap(x) for x in found]),
                     pa.array(found, pa.list_(pa.int64()))], ["set_id", "n", "bits", "shingles"])

    texts = rows.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = texts.doc_id.eqNullSafe(chosen.doc_id) & (texts.text_key == chosen.text_key)
    return maybe_chosen(texts, chosen).join(chosen, same).select("set_id", "text").mapInArrow(
        run, "set_id long, n long, bits array<long>, shingles array<long>")


def signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """What a set is indexed and looked up by among pairs whose larger set lies in ``band``.

    Such a pair differs in at most ``most`` shingles. The shingles' universe
    is hashed into ``most + 2`` segments or more, so at least two segments are
    equal in both sets. The index holds subsets of two segments: one segment
    alone is often equal in documents that share a passage. Up to about 20
    segments all pairs of segments are indexed, and no link can be missed.
    With more, about 0.4 of the segments are equal even at similarity 0.75,
    and pairs of near segments suffice: the chance that all of them
    differ is below 1 in a million there and falls fast above.

    For small sets, whose segments would hold next to nothing, it costs less
    to take half as many segments and allow one difference in each: they are
    indexed whole and with each one shingle left out. Sets too small to differ
    at all need no index.
    """
    most = 2 * int(BANDS[band]) // 7
    if not most:
        return np.zeros(0, np.int64)
    one_off = most <= 3
    segments = most // 2 + 1 if one_off else most + 2
    salt = np.uint64((band + 1) * int(STEP) % 2**64)
    spread = mix(shingles.view(np.uint64) + salt)
    segment = (spread % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    values, segment = mix(spread)[order], segment[order]
    filled, first = np.unique(segment, return_index=True)
    sums = np.zeros(segments, dtype=np.uint64)
    sums[filled] = np.add.reduceat(values, first)
    if one_off:
        place = np.concatenate([np.arange(segments), segment])
        total = np.concatenate([sums, sums[segment] - values])
        found = mix(total + mix(place.astype(np.uint64) + salt))
    else:
        sums = mix(sums + mix(np.arange(segments).astype(np.uint64) + salt))
        full = np.isin(np.arange(segments), filled)
        apart = min(segments // 2, -(-SUBSETS // segments))
        found = np.concatenate([
            mix(sums + np.uint64(3) * np.roll(sums, -d))[full | np.roll(full, -d)] for d in range(1, apart + 1)])
    return np.unique(found).view(np.int64)


def indexed(sets: DataFrame) -> DataFrame:
    """``(signature, set_id)`` for the set's own band and the one above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, found = part.column("set_id").to_numpy(), []
                for row in part.column("shingles"):
                    own = row.values.to_numpy()
                    band = int(np.searchsorted(BANDS, len(own)))
                    found.append(np.concatenate([signatures(own, band), signatures(own, band + 1)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(np.repeat(ids, [len(x) for x in found]))],
                    ["signature", "set_id"])

    return sets.select("set_id", "shingles").mapInArrow(run, "signature long, set_id long")


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Mark written ``rows`` to go to every task, unless they are too many."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have 100 * intersection >= 75 * union.

    Sizes and bitmaps rule out most others, so few sets are read and moved.
    """
    maps = sets.select("set_id", "n", "bits")
    near = written(pairs.join(maps.alias("x"), F.expr("a = x.set_id")).join(maps.alias("y"), F.expr(
        "b = y.set_id and 4 * x.n >= 3 * y.n and 4 * y.n >= 3 * x.n"
        f" and 7 * (x.n + y.n - ({DIFFERING})) >= 6 * (x.n + y.n)")).select("a", "b"), "near-pairs")
    paired = written(near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct(), "paired")
    sets = sets.join(sent_if_few(paired), "set_id", "left_semi")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (near.join(left, "a").join(right, "b")
            .where(common * 100 >= (F.size("x") + F.size("y") - common) * 75).select("a", "b"))


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """For each of ``COUNTS`` hash values, how many shingles of all ``sets`` have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("shingles").flatten().to_numpy() % COUNTS, minlength=COUNTS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["value", "count"])

    found = (sets.select("shingles").mapInArrow(run, "value long, count long")
             .groupBy("value").agg(F.sum("count").alias("count")).toArrow())
    counts = np.zeros(COUNTS, np.int64)
    counts[found.column("value").to_numpy()] = found.column("count").to_numpy()
    return counts


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """The shingles of each of ``sets (set_id, root, shingles)`` by which its partners are found.

    See `sharing_rare_shingles`. ``rest`` is the number of shingles from this
    one on, ``known`` the number of those that other sets may hold, too.
    """
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows, sizes, known, rest, found, maps = [], [], [], [], [], []
                for i, row in enumerate(part.column("shingles")):
                    own = row.values.to_numpy()
                    often = counts.value[own % COUNTS]
                    shared = own[often > 1]
                    spare = len(shared) - -(-3 * len(own) // 4) + 1
                    if spare <= 0:
                        continue
                    found.append(shared[np.lexsort((shared, often[often > 1]))[:spare]])
                    rows.append(np.full(spare, i))
                    rest.append(len(shared) - np.arange(spare))
                    sizes.append(np.full(spare, len(own)))
                    known.append(np.full(spare, len(shared)))
                    maps += [bitmap(shared)] * spare
                if rows:
                    rows = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("set_id").take(rows), part.column("root").take(rows),
                         *[pa.array(np.concatenate(x)) for x in (sizes, known, rest, found)],
                         bitmaps(maps)],
                        ["set_id", "root", "n", "known", "rest", "shingle", "bits"])

    return sets.select("set_id", "root", "shingles").mapInArrow(
        run, "set_id long, root long, n long, known long, rest long, shingle long, bits array<long>")


def sharing_rare_shingles(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``apart (set_id, root)`` with different roots that may be similar enough.

    Two sets of n and m shingles at similarity 0.75 share at least
    ``3 / 7 * (n + m)``, so three quarters of either. With all shingles in one
    order, they then share one of the first ``n - ceil(0.75 * n) + 1`` of each,
    and as many as they must share stand from there on. Rare shingles come
    first in the order, so sets that have only a passage in common don't meet.
    How rare a shingle is follows from counts by hash value, which need no
    join. Shingles of one set only come first and match nothing, so they need no row.

    Sets that do meet are compared by a bitmap in which each shingle flips one
    bit: bitmaps differ in no more bits than their sets do in shingles. The
    join thus puts out few pairs but links, and no link is missed.
    """
    first = written(rarest_shingles(written(sets.select("set_id", "shingles").join(sent_if_few(apart), "set_id"), "apart")), "rare-shingles")
    # One side leaves out the largest component at each shingle, whose members needn't meet one another.
    largest = written(first.groupBy("shingle", "root").agg(F.count("*").alias("members")).groupBy("shingle")
                      .agg(F.max(F.struct("members", "root"))["root"].alias("largest"), F.count("*").alias("roots"))
                      .where("roots > 1").select("shingle", "largest"), "shared-shingles")
    first = written(first.join(sent_if_few(largest), "shingle"), "shared-rows")
    return (first.where("root <> largest").alias("x").join(first.alias("y"), F.expr(
        "x.shingle = y.shingle and x.root <> y.root and (x.set_id < y.set_id or y.root = y.largest)"
        " and 7 * least(x.rest, y.rest) >= 3 * (x.n + y.n)"
        f" and 7 * (x.known + y.known - ({DIFFERING})) >= 6 * (x.n + y.n)"))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())


def components_that_meet(members: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """``(set_id, root)`` of all ``sets`` in components that share a signature with another one.

    Only these can hold links not yet found. A component counts once at each
    signature, however many of its sets have it.
    """
    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))

    # The filter is stated so that both uses share the shuffle by signature.
    met = (placed(members).select("signature", "root").where("signature is not null and root is not null")
           .repartition("signature").distinct())
    split = (met.groupBy("signature").agg(F.min("root").alias("r"), F.max("root").alias("s"))
             .where("r <> s").select("signature"))
    meeting = met.join(split, "signature").select("root").distinct()
    return placed(sets.select("set_id")).select("set_id", "root").join(meeting, "root", "left_semi")


def link_documents(rows: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``rows (doc_id, text)``.

    Documents link when 100 * intersection >= 75 * union of their 5-word
    shingle sets; ``component_id`` is the smallest doc_id reachable by links.
    Equal sets are one node from the start. Sets that share a signature are
    first compared with the group's smallest only, so large groups of near
    copies cost one comparison a member. Sets that are by then in different
    components are paired by their rarest shingles, so every link between
    components is found, and sets with only a passage in common don't meet.

    Documents without words are alone; their ``n_shingles`` is 0. Repeated
    rows and repeated ids are rows of their own; a null id is never the
    smallest.
    """
    found = written(summaries(rows), "summaries")
    chosen = written(sets_with_company(found), "chosen")
    sets = written(shingles_of(rows, chosen), "shingles")
    # Dealt by signature once, for both the groups and their members.
    index = indexed(sets).repartition("signature")
    groups = (index.groupBy("signature").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z"))
              .where("a <> z").select("signature", "a"))
    members = written(index.join(groups, "signature"), "members")
    pairs = members.where("a <> set_id").select("a", F.col("set_id").alias("b")).distinct()
    links = written(verified(pairs, sets), "links")
    roots = components(links)

    apart = written(components_that_meet(members.where("a <> set_id"), sets, roots), "apart")
    more = written(verified(sharing_rare_shingles(apart, sets), sets), "links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    nodes = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    placed = nodes.where("n_shingles > 0").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root").select("doc_id", "n_shingles", "component_id").unionByName(
        nodes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    return link_documents(documents(spark, tables_dir))
