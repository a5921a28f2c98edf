"""Packing tokenised documents into fixed windows by non-negative least squares."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, random_key, running_positions, written
from tidepool.llm.texts import slices

WINDOW = 4096
CELLS = 64
END_ID = 2
# Rows of 2**RANGE_BITS consecutive places are packed together when order counts.
RANGE_BITS = 11
# Encoded words kept per worker process, by tokenizer.
CACHED_WORDS = 400_000
_encoded: dict[int, dict[str, bytes]] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def simplified(texts: pa.Array) -> pa.Array:
    """The same tokens from fewer distinct words.

    The tokenizer lower-cases and always parts a letter from a following
    punctuation mark, so doing both first changes nothing. A text that may spell
    a special token, which is matched as written, stays as it is.
    """
    if pc.any(pc.match_substring(texts, "<|")).as_py():
        return texts
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([!-/:-@\[-`{-~])", r"\1 \2")


def tokenised(rows: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID,
              also: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, ids)`` per row: token ids as little-endian unsigned 32-bit bytes.

    The tokenizer must lower-case, drop white space and never join words
    across it or letters with punctuation. Each batch is then cut into words
    by Arrow and only distinct words not met before are encoded. ``end_id``
    closes every document; a null text is empty. Long columns named in ``also``
    are carried along.
    """
    with open(tokenizer_file or default_tokenizer()) as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(model)
        known = _encoded.setdefault(hash(model), {})
        end = np.array([end_id], dtype=np.uint32).tobytes()
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words = pc.ascii_split_whitespace(simplified(pc.fill_null(part.column("text"), "")))
                coded = words.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = [w for w in distinct if w not in known]
                for i in range(0, len(new), 10_000):
                    some = new[i:i + 10_000]
                    for w, e in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                        known[w] = np.array(e.ids, dtype=np.uint32).tobytes()
                pieces = [known[w] for w in distinct] + [end]
                lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
                flat, starts = np.frombuffer(b"".join(pieces), np.uint32), np.cumsum(lengths) - lengths
                # The end id follows each document's last word.
                per_row = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
                order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                                  np.cumsum(per_row), len(pieces) - 1)
                n = lengths[order]
                ends = np.cumsum(n)
                ids = flat[np.arange(ends[-1]) + np.repeat(starts[order] - ends + n, n)]
                row_ends = ends[np.cumsum(per_row + 1) - 1]
                offsets = np.concatenate([[0], row_ends]).astype(np.int64) * 4
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(per_row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), binary.cast(pa.binary()), *map(part.column, also)],
                    ["doc_id", "ids", *also])

    return rows.select("doc_id", "text", *also).mapInArrow(
        encode, ", ".join(["doc_id long", "ids binary", *[f"{c} long" for c in also]]))


@functools.cache
def combinations(cells: int, depth: int = 4) -> np.ndarray:
    """Ways to fill a window of ``cells`` with at most ``depth`` lengths, as counts per length.

    For each single length, as many as fit with one more to fill the rest
    are added, so short documents have ways of their own.
    """
    found = {(cells,)}
    for parts in range(2, depth + 1):
        for head in itertools.combinations_with_replacement(range(1, cells), parts - 1):
            rest = cells - sum(head)
            if rest >= head[-1]:
                found.add((*head, rest))
    for length in range(1, cells):
        rest = cells % length
        found.add(tuple(sorted([length] * (cells // length) + [rest] * (rest > 0))))
    matrix = np.zeros((cells, len(found)))
    for j, lengths in enumerate(sorted(found)):
        for length in lengths:
            matrix[length - 1, j] += 1
    return matrix


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], dtype=bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            solution = np.zeros_like(x)
            solution[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            falling = used & (solution <= 0)
            if not falling.any():
                x = solution
                break
            step = np.min(x[falling] / (x[falling] - solution[falling] + 1e-300))
            x = x + step * (solution - x)
            used &= x > 1e-9
            x[~used] = 0
    return x


def repeat_counts(tails: np.ndarray, window: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """``(combinations, repeats)`` for the histogram ``tails`` of lengths 0 to window - 1.

    Repeats are rounded down and never use more documents than there are.
    Lengths are rounded up to cells, so windows keep small gaps; as many
    documents stay out of the combinations as it takes to fill those gaps.
    """
    grid = window // cells
    lengths = np.arange(window)
    cell = -(-lengths // grid)
    have = np.bincount(cell, weights=tails, minlength=cells + 1)[1:]
    tokens = np.bincount(cell, weights=tails * lengths, minlength=cells + 1)[1:]
    mean = np.divide(tokens, have, out=np.zeros(cells), where=have > 0)
    ways = combinations(cells)
    solved = non_negative_least_squares(ways, have)
    share = 1.0
    while True:
        repeats = np.zeros(len(solved), dtype=np.int64)
        left = have.copy()
        for j in np.argsort(-solved):
            if solved[j] * share < 1:
                continue
            need = ways[:, j] > 0
            repeats[j] = min(int(solved[j] * share), int((left[need] // ways[need, j]).min()))
            left -= repeats[j] * ways[:, j]
        gaps = repeats.sum() * window - ((have - left) * mean).sum()
        if (left * mean).sum() >= 1.05 * gaps or share < 0.01:
            return ways, repeats
        share *= 0.97


def pack(tokens: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """Pack ``(doc_id, ids)`` into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, gapless from 0.

    Documents longer than a window fill windows of their own; what is left
    of each is one length of the histogram. Shallow combinations of lengths
    that fill a window get repeat counts by non-negative least squares;
    rounded down, they place most documents whole. The residual documents are
    laid end to end and poured into the gaps of those windows, then into new
    ones, and are cut where a window is full. Only the last window can stay
    short. Rows may repeat; rows without tokens give no piece.
    """
    spark = tokens.sparkSession
    tokens = written(tokens.withColumns({
        "_row": F.monotonically_increasing_id(),
        "doc_tokens": (F.octet_length("ids") / 4).cast("long")}), "tokens")
    rows = written(tokens.select("_row", "doc_tokens", random_key("_row").alias("_key"),
                                 (F.col("doc_tokens") % window).alias("tail"),
                                 F.floor(F.col("doc_tokens") / window).alias("full"),
                                 F.lit(0).alias("_one")), "lengths")

    histogram = np.zeros(window)
    for r in rows.groupBy("tail").count().collect():
        histogram[r["tail"]] = r["count"]
    histogram[0] = 0
    ways, repeats = repeat_counts(histogram, window, cells)

    full = running_positions(rows.where("full > 0"), ["_one"], "_key", ["_row"], "_first", "full")
    full = (full.withColumn("_n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)))
            .select("_row", (F.col("_n") * window).alias("start"),
                    F.lit(window).cast("long").alias("length"),
                    (F.col("_first") + F.col("_n")).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
    base = int(rows.agg(F.coalesce(F.sum("full"), F.lit(0))).first()[0])

    # Which ranks of each cell go to which combination.
    ranges, taken, first = [], np.zeros(cells, dtype=np.int64), base
    for j in np.flatnonzero(repeats):
        for c in np.flatnonzero(ways[:, j]):
            each = int(ways[c, j])
            ranges.append((int(c) + 1, int(taken[c]), int(taken[c] + each * repeats[j]), each, first))
            taken[c] += each * repeats[j]
        first += int(repeats[j])
    plan = spark.createDataFrame(ranges, "_cell int, _from bigint, _to bigint, _each bigint, _window bigint")
    tails = rows.where("tail > 0").withColumn(
        "_cell", F.ceil(F.col("tail") / (window // cells)).cast("int"))
    ranked = running_positions(tails, ["_cell"], "_key", ["_row"], "_rank")
    # The plan has at most cells * cells rows.
    placed = written(ranked.join(F.broadcast(plan.withColumnRenamed("_cell", "_c")),
                                 (F.col("_cell") == F.col("_c")) & (F.col("_rank") >= F.col("_from"))
                                 & (F.col("_rank") < F.col("_to")), "left")
                     .select("_row", "_key", "_one", "full", "tail", (F.col("_window") + F.floor(
                         (F.col("_rank") - F.col("_from")) / F.col("_each"))).alias("sequence_id")), "placed")
    order = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence_id is not null").select(
        "_row", (F.col("full") * window).alias("start"), F.col("tail").alias("length"), "sequence_id",
        F.coalesce(F.sum("tail").over(order), F.lit(0)).alias("offset"))

    # Gaps and residual documents on one line of tokens, met block by block.
    gaps = (placed.where("sequence_id is not null").groupBy("sequence_id")
            .agg(F.sum("tail").alias("filled")).withColumn("room", window - F.col("filled"))
            .where("room > 0").withColumns({"_key": random_key("sequence_id"), "_one": F.lit(0)}))
    gaps = running_positions(written(gaps, "gaps"), ["_one"], "_key", ["sequence_id"], "at", "room")
    loose = running_positions(placed.where("sequence_id is null"), ["_one"], "_key", ["_row"], "at", "tail")
    room = gaps.agg(F.coalesce(F.sum("room"), F.lit(0))).first()[0]
    rest = placed.where("sequence_id is null").agg(F.coalesce(F.sum("tail"), F.lit(0))).first()[0]
    extra = spark.range(max(0, -(-(rest - room) // window))).select(
        (F.col("id") + first).alias("sequence_id"), F.lit(0).cast("long").alias("filled"),
        F.lit(window).cast("long").alias("room"), (F.col("id") * window + room).alias("at"))

    def blocks(at: str, size: str):
        return F.explode(F.sequence(F.floor(F.col(at) / window),
                                    F.floor((F.col(at) + F.col(size) - 1) / window)))

    spaces = gaps.select("sequence_id", "filled", "room", "at").unionByName(extra).select(
        "*", blocks("at", "room").alias("_block"))
    poured = loose.select("_row", "full", "tail", F.col("at").alias("_at")).select(
        "*", blocks("_at", "tail").alias("_block"))
    low = F.greatest("at", "_at")
    high = F.least(F.col("at") + F.col("room"), F.col("_at") + F.col("tail"))
    cut = (spaces.join(poured, "_block")
           .where((low < high) & (F.floor(low / window) == F.col("_block")))
           .select("_row", (F.col("full") * window + low - F.col("_at")).alias("start"),
                   (high - low).alias("length"), "sequence_id",
                   (F.col("filled") + low - F.col("at")).alias("offset")))

    return with_ids(full.unionByName(whole).unionByName(cut), tokens)


def with_ids(pieces: DataFrame, tokens: DataFrame) -> DataFrame:
    return (pieces.join(tokens, "_row")
            .select("doc_id", "start", "length",
                    F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
                    "doc_tokens", "sequence_id", "offset"))


def pack_lengths(lengths: np.ndarray, window: int, cells: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths as `pack` does: ``(index, start, length, sequence, offset)``."""
    pieces, count = [], 0
    for i in np.flatnonzero(lengths >= window):
        for n in range(lengths[i] // window):
            pieces.append((i, n * window, window, count, 0))
            count += 1
    tails = lengths % window
    ways, repeats = repeat_counts(np.bincount(tails[tails > 0], minlength=window), window, cells)
    waiting: list[list[int]] = [[] for _ in range(cells + 1)]
    for i in np.flatnonzero(tails)[::-1]:
        waiting[-(-tails[i] // (window // cells))].append(i)
    filled = [[waiting[c + 1].pop() for c in np.flatnonzero(ways[:, j]) for _ in range(int(ways[c, j]))]
              for j in np.flatnonzero(repeats) for _ in range(repeats[j])]
    loose = [i for own in waiting for i in own]
    # Windows whose gaps the loose documents can't fill are taken apart.
    rest = tails[loose].sum()
    gaps = sum(window - tails[own].sum() for own in filled)
    while filled and gaps > rest:
        own = filled.pop()
        loose += own
        gaps -= window - tails[own].sum()
        rest += tails[own].sum()
    room = []
    for own in filled:
        used = 0
        for i in own:
            pieces.append((i, lengths[i] - tails[i], tails[i], count, used))
            used += tails[i]
        if used < window:
            room.append((count, used))
        count += 1
    room.reverse()
    for i in sorted(loose):
        start = lengths[i] - tails[i]
        while start < lengths[i]:
            if not room:
                room.append((count, 0))
                count += 1
            sequence, used = room.pop()
            size = min(lengths[i] - start, window - used)
            pieces.append((i, start, size, sequence, used))
            start += size
            if used + size < window:
                room.append((sequence, used + size))
    return pieces


def pack_in_order(tokens: DataFrame, place: str, window: int = WINDOW, cells: int = CELLS,
                  range_bits: int = RANGE_BITS) -> DataFrame:
    """Like `pack`, with sequences numbered in the order of the long column ``place``.

    Rows of ``2**range_bits`` consecutive places are packed together, and their
    sequences follow those of all places before. Repeats of a document within
    a range go to separate sequences, so each range ends with a short window
    per repeat at most.
    """
    tokens = written(tokens.withColumns({
        "_row": F.monotonically_increasing_id(), "_range": F.shiftright(place, range_bits),
        "_same": F.xxhash64("doc_id", "ids"), "doc_tokens": (F.octet_length("ids") / 4).cast("long")}), "tokens")

    def plan(group: pa.Table) -> pa.Table:
        group = group.sort_by([("_place", "ascending"), ("_row", "ascending")])
        lengths, met = group.column("doc_tokens").to_numpy(), {}
        turns = np.zeros(len(lengths), dtype=np.int64)
        for i, same in enumerate(group.column("_same").to_pylist()):
            turns[i] = met[same] = met.get(same, -1) + 1
        found, first = [], 0
        for turn in range(turns.max() + 1):
            own = np.flatnonzero(turns == turn)
            pieces = [(own[i], start, size, first + sequence, offset)
                      for i, start, size, sequence, offset in pack_lengths(lengths[own], window, cells)]
            first = max([first, *[p[3] + 1 for p in pieces]])
            found += pieces
        columns = np.array(found, dtype=np.int64).reshape(-1, 5).T
        return pa.table({"_row": group.column("_row").to_numpy()[columns[0]],
                         "_range": np.full(len(found), group.column("_range")[0].as_py()),
                         "start": columns[1], "length": columns[2], "_sequence": columns[3], "offset": columns[4]})

    pieces = written(
        tokens.select("_row", "_range", F.col(place).alias("_place"), "_same", "doc_tokens").groupBy("_range")
        .applyInArrow(plan, "_row long, _range long, start long, length long, _sequence long, offset long"), "pieces")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("_range").agg((F.max("_sequence") + 1).alias("_count")).select(
        "_range", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"))
    return with_ids(pieces.join(firsts, "_range").select(
        "_row", "start", "length", (F.col("_first") + F.col("_sequence")).alias("sequence_id"), "offset"), tokens)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in packed sequences of 4096 tokens, with a checksum of its ids."""
    return pack(tokenised(documents(spark, tables_dir))).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
