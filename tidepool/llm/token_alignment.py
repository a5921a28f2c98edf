"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenisations of a text cover the same bytes. Places where both end a
token and both go on with a token that starts with a space are anchors: they
cut the text into short windows, mostly single words. A window's alignment
depends on its token ids alone, so it is worked out once per pair of id tuples.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, written
from tidepool.llm.texts import slices

# A linked pair of ids is one number: the first id shifted by this, plus the second.
ID_BITS = 20
# Texts and windows remembered per worker process.
REMEMBERED = 300_000
# Pairs whose counts are sent to every task (16 bytes each); beyond this they are joined.
MOST_SENT = 8_000_000
# Texts with spaces that a tokenizer may join to other white space are encoded whole.
IRREGULAR = r"^ | $|  |[\s\v\x{85}\p{Z}] [\s\v\x{85}\p{Z}]"

NOTHING = (0, 0, 0, b"", "")
_aligners: dict[int, Aligner] = {}


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Two tokenizers, and the alignments of all texts and windows met lately.

    An alignment is ``(first tokens, second tokens, groups, links, text of the
    groups)``, its links being packed 64-bit pairs of ids.
    """

    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.first = Tokenizer.from_str(byte_model)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        symbols = byte_symbols()
        self.first_bytes = {i: bytes(symbols[c] for c in entry) if all(c in symbols for c in entry)
                            else entry.encode() for entry, i in self.first.get_vocab().items()}
        self.second_bytes = {i: self.piece_bytes(i) for i in range(self.second.get_piece_size())}
        self.spaced = ({i for i, b in self.first_bytes.items() if b[:1] == b" "},
                       {i for i, b in self.second_bytes.items() if b[:1] == b" "})
        self.texts: dict[str, tuple | None] = {}
        self.windows: dict[tuple, tuple] = {}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def cuts(self, a: list[int], b: list[int]) -> Iterator[tuple[tuple, tuple]]:
        """The id tuples of all windows between anchors."""
        if self.spaced[0].isdisjoint(a[1:]) or self.spaced[1].isdisjoint(b[1:]):
            yield tuple(a), tuple(b)
            return
        i = j = from_a = from_b = end_a = end_b = 0
        while i < len(a):
            if end_a == end_b and i > from_a and a[i] in self.spaced[0] and b[j] in self.spaced[1]:
                yield tuple(a[from_a:i]), tuple(b[from_b:j])
                from_a, from_b = i, j
            if end_a <= end_b:
                end_a += len(self.first_bytes[a[i]])
                i += 1
            while j < len(b) and end_b < end_a:
                end_b += len(self.second_bytes[b[j]])
                j += 1
        yield tuple(a[from_a:]), tuple(b[from_b:])

    def window(self, a: tuple, b: tuple) -> tuple:
        """The alignment of one window: tokens that overlap are linked, shared ends close a group."""
        links, groups = [], []
        i = j = from_a = from_b = 0
        end_a, end_b = len(self.first_bytes[a[0]]), len(self.second_bytes[b[0]])
        while True:
            links.append(a[i] << ID_BITS | b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                from_a, from_b = i, j
                if i == len(a):
                    break
            if step_a:
                end_a += len(self.first_bytes[a[i]])
            if step_b:
                end_b += len(self.second_bytes[b[j]])
        return len(a), len(b), len(groups), np.array(links, np.int64).tobytes(), ";".join(groups)

    def learn(self, texts: list[str]) -> None:
        """Encode new texts and remember their alignments; None where the bytes differ."""
        for at in range(0, len(texts), 5000):
            some = texts[at:at + 5000]
            first = self.first.encode_batch_fast([" " + t for t in some], add_special_tokens=False)
            for text, a, b in zip(some, first, self.second.encode(some, num_threads=1)):
                a, whole = a.ids, b" " + text.encode()
                if not a or not b or b"".join([self.first_bytes[x] for x in a]) != whole or \
                        b"".join([self.second_bytes[x] for x in b]) != whole:
                    self.texts[text] = None
                    continue
                found = []
                for key in self.cuts(a, b):
                    if key not in self.windows:
                        self.windows[key] = self.window(*key)
                    found.append(self.windows[key])
                self.texts[text] = found[0] if len(found) == 1 else joined(found)

    def align(self, texts: list[str], whole: list[bool]) -> Iterator[tuple]:
        """The alignment of each text; all zeros for texts without tokens.

        Both tokenizers start anew at a single space between words, so a text
        is put together from its words unless ``whole`` says otherwise.
        """
        if len(self.texts) > REMEMBERED or len(self.windows) > REMEMBERED:
            self.texts.clear()
            self.windows.clear()
        parts = [[t] if w else t.split(" ") for t, w in zip(texts, whole)]
        self.learn(list({p for some in parts for p in some if p not in self.texts}))
        for some in parts:
            found = [self.texts[p] for p in some]
            yield NOTHING if None in found else joined(found)


def joined(found: list[tuple]) -> tuple:
    """The alignment of texts that follow one another."""
    n_a, n_b, n_groups, links, groups = zip(*found)
    return sum(n_a), sum(n_b), sum(n_groups), b"".join(links), ";".join(groups)


def align(rows: DataFrame, byte_model_file: str, piece_model_file: str, keep_groups: bool = False) -> DataFrame:
    """Align both tokenisations of every ``text``, one row per row of ``rows``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens that share bytes), ``groups_sha256``, and ``pairs`` with
    ``times``: the distinct linked id pairs and how often each occurs.
    ``keep_groups`` adds the groups' text, ``a1,a2|b1;a3|b2,b3``.

    The first tokenizer is byte-level, the second works on pieces and puts a
    space in front by itself. A null or empty text has no tokens, nor has one
    that a tokenizer doesn't give back byte for byte; its digest is ''. Other columns are ignored.
    """
    with open(byte_model_file) as f:
        byte_model = f.read()
    with open(piece_model_file, "rb") as f:
        piece_model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((byte_model, piece_model))
        aligner = _aligners.get(key) or _aligners.setdefault(key, Aligner(byte_model, piece_model))
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                texts = pc.fill_null(part.column("text"), "")
                whole = pc.match_substring_regex(texts, IRREGULAR).to_pylist()
                found = list(aligner.align(texts.to_pylist(), whole))
                pairs, times = [], []
                for x in found:
                    distinct, n = np.unique(np.frombuffer(x[3], np.int64), return_counts=True)
                    pairs.append(distinct)
                    times.append(n.astype(np.int32))
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                columns = {
                    "doc_id": part.column("doc_id"),
                    **{name: pa.array([x[i] for x in found], pa.int64())
                       for i, name in enumerate(["n_a", "n_b", "n_groups"])},
                    "n_links": pa.array([len(x[3]) // 8 for x in found], pa.int64()),
                    "groups_sha256": pa.array([hashlib.sha256(x[4].encode()).hexdigest() if x[0] else ""
                                               for x in found]),
                    "pairs": pa.ListArray.from_arrays(offsets, np.concatenate(pairs)),
                    "times": pa.ListArray.from_arrays(offsets, np.concatenate(times))}
                if keep_groups:
                    columns["groups"] = pa.array([x[4] for x in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return rows.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<long>, times array<int>" + (", groups string" if keep_groups else ""))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: documents that hold a linked pair, and whether its first id has none higher."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count(), "pair_counts")
    # One row per id of the first vocabulary.
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("count").alias("highest"))
    return (counts.join(highest, F.shiftright("pair", ID_BITS) == F.col("a"))
            .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))


def with_pair_counts(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to written alignments, from the counts of `pair_counts`.

    ``n_best`` is the number of links whose pair is a best one for its first
    id, ``count_sum`` the sum of all links' counts. Up to ``most_sent`` pairs
    go to every task; a larger table is joined instead.
    """
    counts = written(pair_counts(aligned), "pair_counts")
    if counts.count() > most_sent:
        rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
        links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        sums = (links.select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
                .join(counts, "pair").groupBy("_row")
                .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                     F.sum(F.col("times") * F.col("count")).alias("count_sum")))
        return rows.join(sums, "_row", "left").drop("_row", "pairs", "times").fillna(0, ["n_best", "count_sum"])

    table = counts.orderBy("pair").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast(
        [table.column(c).to_numpy() for c in ("pair", "count", "best")])
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = known.value
        for batch in batches:
            lengths = pc.list_value_length(batch.column("pairs")).to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(pair, batch.column("pairs").flatten().to_numpy())
            ends = np.cumsum(lengths)
            sums = []
            for values in (times * best[at], times * count[at]):
                total = np.concatenate([[0], np.cumsum(values)])
                sums.append(pa.array(total[ends] - total[ends - lengths], pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *sums], [*kept, "n_best", "count_sum"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema]
    return aligned.mapInArrow(run, ", ".join([*fields, "n_best long", "count_sum long"]))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = written(align(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model")), "alignments")
    return with_pair_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")
