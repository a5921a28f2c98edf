"""Scoring texts with a probabilistic suffix tree over their bytes.

A text is read as its lower-cased words, each with a space after it, and one
end symbol. A state of the tree is a context of up to ``DEPTH`` symbols; it
is kept where what follows differs enough from what follows its own shorter
suffix. Each symbol is predicted by the longest state that its history ends in.

The tree spells any word. A fixed share of a word's chance comes from how often
training holds it, the rest from the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.labels import in_fold
from tidepool.llm.tables import documents, written
from tidepool.llm.texts import LOWER, slices, text_bytes, word_hashes, word_spans

DEPTH = 6
# Never a byte of UTF-8 text. Before a text starts, its history is all ends.
END = 0xFF
SPACE = 0x20
# The key of the end among the hashes of words.
END_WORD = 0
# A context with one next symbol, and a word sent to every task, make up at least
# this share of the training text. So no more than 2**22 of each exist per depth.
LEAST_SHARE = 2.0**-22
# A state must save this many nats of training text for each next symbol it lists.
STATE_COST = 2.0
# How much of a word's chance comes from its count.
COUNT_SHARE = 0.3
# Distinct keys that a task holds before it hands their counts on.
MOST_HELD = 3_000_000
WORDS, WINDOWS = 0, 1


def symbols(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts joined, and the offsets at which each text starts and ends."""
    lengths = ends - starts
    first = np.searchsorted(starts, at)
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    texts = np.arange(len(at))
    offsets = before[first] + texts
    place = before[:-1] + np.repeat(texts[:-1], np.diff(first))
    out = np.full(offsets[-1], END, dtype=np.uint8)
    out[place + lengths] = SPACE
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[inside + np.repeat(place, lengths)] = data[inside + np.repeat(starts, lengths)]
    return out, offsets


def windows(stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each symbol with its ``DEPTH`` predecessors, as one number.

    The symbol is the lowest byte and its nearest predecessor the highest, so
    contexts with a common suffix have a common beginning.
    """
    place = np.arange(len(stream)) - np.repeat(offsets[:-1], np.diff(offsets))
    found = stream.astype(np.int64)
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(stream), END, dtype=np.int64)
        earlier[back:] = stream[:-back]
        earlier[place < back] = END
        found |= earlier << (8 * (DEPTH + 1 - back))
    return found


def read_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(word hashes, texts' first words, windows, texts' first windows)``; both offsets close with the total."""
    data, at = text_bytes(column)
    data = LOWER[data]
    starts, ends = word_spans(data, at)
    stream, offsets = symbols(data, at, starts, ends)
    return (word_hashes(data, starts, ends).view(np.int64), np.searchsorted(starts, at),
            windows(stream, offsets), offsets)


def counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count[order], first) if len(key) else count


def gather(rows: DataFrame) -> DataFrame:
    """``(kind, key, count)`` of all words and all windows of every ``text``.

    Tasks count on their own and hand on distinct keys, so frequent words and
    contexts are combined before the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {WORDS: ([], []), WINDOWS: ([], [])}

        def hand_on(kind: int) -> Iterator[pa.RecordBatch]:
            key, count = counted(*held[kind])
            held[kind] = ([], [])
            for i in range(0, len(key), 100_000):
                some = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key[some]), kind, np.int32)), pa.array(key[some]), pa.array(count[some])],
                    ["kind", "key", "count"])

        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                words, _, seen, _ = read_texts(part.column("text"))
                ends = np.full(part.num_rows, END_WORD, np.int64)
                for kind, new in ((WORDS, np.concatenate([words, ends])), (WINDOWS, seen)):
                    key, count = np.unique(new, return_counts=True)
                    held[kind][0].append(key)
                    held[kind][1].append(count)
                    if sum(map(len, held[kind][0])) > MOST_HELD:
                        key, count = counted(*held[kind])
                        held[kind] = ([key], [count])
                        if len(key) > MOST_HELD // 2:
                            yield from hand_on(kind)
        for kind in held:
            if held[kind][0]:
                yield from hand_on(kind)

    return (rows.select("text").mapInArrow(run, "kind int, key long, count long")
            .groupBy("kind", "key").agg(F.sum("count").alias("count")))


def grow(seen: DataFrame) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The tree from ``(key, count)`` of all windows.

    Returns the log10 chance of each symbol without history, and for each
    depth from 1 on the listed ``(context, symbol)`` pairs with their log10
    chances and the contexts with the log10 weight that falls to symbols not listed.

    A state's chances are its counts, with those of its suffix mixed in: the
    more different symbols follow, and the more of them are too rare to be
    listed, the heavier that share.
    """
    total = int(seen.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    least = max(1.0, total * LEAST_SHARE)
    symbol = F.col("key").bitwiseAND(0xFF)
    root = np.ones(256)
    for r in seen.groupBy(symbol.alias("symbol")).agg(F.sum("count").alias("n")).collect():
        root[r["symbol"]] += r["n"]
    root /= root.sum()
    chances = F.array(*[F.lit(float(p)) for p in root])
    shorter = None
    levels = []
    for depth in range(1, DEPTH + 1):
        # At most 256 symbols follow a context, so its window is small.
        context = Window.partitionBy("context")
        listed = F.col("n") >= least
        pairs = (seen.groupBy(F.shiftright("key", 8 * (DEPTH + 1 - depth)).alias("context"), symbol.alias("symbol"))
                 .agg(F.sum("count").alias("n"))
                 .withColumns({"all": F.sum("n").over(context),
                               "listed": F.sum(F.when(listed, F.col("n"))).over(context),
                               "kinds": F.count(F.when(listed, 1)).over(context)})
                 .where(listed))
        if shorter is None:
            pairs = pairs.withColumn("before", F.get(chances, F.col("symbol").cast("int")))
        else:
            pairs = pairs.withColumn("suffix", F.shiftright("context", 8)).join(
                shorter.select(F.col("context").alias("suffix"), "symbol", F.col("chance").alias("before")),
                ["suffix", "symbol"])
        saved = F.sum(F.col("n") * F.log(F.col("n") / F.col("all") / F.col("before"))).over(context)
        rest = F.col("kinds") + F.col("all") - F.col("listed")
        weight = rest / (F.col("all") + F.col("kinds"))
        own = F.col("n") / (F.col("all") + F.col("kinds")) + weight * F.col("before")
        shorter = written(
            pairs.withColumn("state", saved >= STATE_COST * F.col("kinds"))
            .select("context", "symbol", "state", F.when(F.col("state"), own).otherwise(F.col("before")).alias("chance"),
                    F.log10(weight).alias("weight")), "suffix_tree")
        kept = shorter.where("state").select(
            (F.shiftleft("context", 8) + F.col("symbol")).alias("pair"), F.log10("chance").alias("chance"),
            "weight").orderBy("pair").toArrow()
        pair, chance, weights = (kept.column(c).to_numpy() for c in ("pair", "chance", "weight"))
        states, first = np.unique(pair >> 8, return_index=True)
        levels.append((pair, chance, states, weights[first]))
    return np.log10(root), levels


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_chances(tree: tuple[np.ndarray, list[tuple[np.ndarray, ...]]], seen: np.ndarray) -> np.ndarray:
    """log10 of the chance of each window's symbol after its context."""
    root, levels = tree
    result = np.zeros(len(seen))
    left = np.arange(len(seen))
    for depth in range(DEPTH, 0, -1):
        pairs, chances, states, weights = levels[depth - 1]
        context = seen[left] >> (8 * (DEPTH + 1 - depth))
        at, listed = find(pairs, context << 8 | seen[left] & 0xFF)
        result[left[listed]] += chances[at[listed]]
        left, context = left[~listed], context[~listed]
        at, state = find(states, context)
        result[left[state]] += weights[at[state]]
    result[left] += root[seen[left] & 0xFF]
    return result


def score_texts(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole ``text`` of ``rows`` with a tree grown from all of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10 chance
    when each token is drawn on its own, by counts plus one) and ``score``
    (log10 chance by the tree and the words' counts). A null text is empty and has only its end.
    Rows may repeat; other columns are ignored.

    Counts of frequent words go to every task, those of all others are joined.
    """
    spark = rows.sparkSession
    found = written(gather(training), "gathered")
    words = found.where(F.col("kind") == WORDS)
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    log_spelt = float(np.log10(1 - COUNT_SHARE)) if total else 0.0
    log_each = float(np.log10(COUNT_SHARE / max(total, 1)))
    frequent = F.col("count") >= total * LEAST_SHARE
    table = words.where(frequent).orderBy("key").toArrow()
    model = spark.sparkContext.broadcast((
        table.column("key").to_numpy(), table.column("count").to_numpy(),
        grow(found.where(F.col("kind") == WINDOWS).select("key", "count"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, tree = model.value
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                hashes, first, seen, _ = read_texts(part.column("text"))
                distinct, place = np.unique(seen, return_inverse=True)
                # A space or the end closes each token.
                closes = np.flatnonzero(np.isin(seen & 0xFF, (SPACE, END)))
                keys = np.full(len(closes), END_WORD, np.int64)
                keys[seen[closes] & 0xFF == SPACE] = hashes
                first = first + np.arange(len(first))
                spelt = log_spelt + np.add.reduceat(
                    log_chances(tree, distinct)[place], np.concatenate([[0], closes[:-1] + 1]))
                at, is_known = find(known, keys)
                base, score = np.zeros(len(keys)), spelt.copy()
                count = counts[at[is_known]]
                base[is_known] = np.log10(count + 1)
                score[is_known] = np.logaddexp2(*(x * np.log2(10) for x in (
                    np.log10(count) + log_each, spelt[is_known]))) / np.log2(10)
                base, score, n_known, rare = (
                    np.concatenate([[0], np.cumsum(x)]) for x in (base, score, is_known, ~is_known))
                rare = pa.array(rare[first], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(np.diff(x)) for x in (first, n_known[first], base[first], score[first])],
                     pa.ListArray.from_arrays(rare, pa.array(keys[~is_known])),
                     pa.ListArray.from_arrays(rare, pa.array(spelt[~is_known]))],
                    ["doc_id", "n_tokens", "n_known", "base", "score", "rare", "spelt"])

    scored = written(
        rows.select("doc_id", "text").mapInArrow(
            run, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>, "
                 "spelt array<double>")
        .withColumn("_row", F.monotonically_increasing_id()), "scored")
    own = F.log10("count") + log_each
    rare = (scored.select("_row", F.inline(F.arrays_zip(F.col("rare").alias("key"), "spelt")))
            .join(words.where(~frequent), "key").groupBy("_row").agg(
                F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
                F.sum(F.greatest(own, "spelt") - F.col("spelt")
                      + F.log10(1 + F.pow(F.lit(10.0), -F.abs(own - F.col("spelt"))))).alias("more_score")))
    rare = scored.drop("rare", "spelt").join(rare, "_row", "left").fillna(0, ["more", "more_base", "more_score"])
    return rare.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + F.col("more_score")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 chances of all documents, learnt from six sevenths of them."""
    rows = documents(spark, tables_dir)
    held_out = in_fold(7, 2)
    return score_texts(rows, rows.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
