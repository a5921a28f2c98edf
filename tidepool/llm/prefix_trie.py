"""The trie of all conversation prefixes, built by halving depths.

A node is a distinct sequence of first turns. Its name is a digest that the
turns' digests add up to, so the name of a long prefix comes from those of its
halves. Blocks of depths are cut at half: the upper half names its cuts, and
below each name hangs a forest of its own. All halves of one height are
worked on together. Blocks of ``LEAF`` turns are named in one go. On
the way back, what a lower half adds up to is grafted onto every node above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import written
from tidepool.operators.scan import running_count

LEAF = 64
# Turn numbers are counted within ranges of this width, and conversation ids listed within such ranges.
RANGE = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"
NAME = ["name_a", "name_b"]


def in_order(turns: DataFrame, digest: Column) -> DataFrame:
    """Add ``place``: how many turns of its conversation come before each, null ``turn`` numbers first.

    Equal numbers are ordered by role and then by a ``digest`` of the text.
    A long conversation is numbered in ranges, each in its own task.
    """
    # Turns without a number have no ranges, so their digests spread them.
    bucket = F.when(F.col("turn").isNull(), F.struct(
        F.lit(0).alias("numbered"), F.lit(0).cast("long").alias("range"), F.coalesce("role", F.lit("")).alias("role"),
        F.shiftright(digest, 54).alias("part"))).otherwise(F.struct(
            F.lit(1).alias("numbered"), F.floor(F.col("turn") / RANGE).alias("range"), F.lit("").alias("role"),
            F.lit(0).cast("long").alias("part")))
    order = [F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), digest]
    return running_count(turns, ["conv_id"], order, "place", bucket).withColumn("place", F.col("place") - 1)


def block(height: int) -> Column:
    return F.floor(F.col("depth") / height)


def lower(height: int) -> Column:
    """Whether a turn lies in the lower half of its block."""
    return F.col("depth") % height >= height // 2


def carried(turns: DataFrame, height: int, giving: Column, totals: dict[str, Column],
            into: dict[str, Column]) -> DataFrame:
    """Hand each block's totals over the rows of one half to the rows of its other half."""
    given = (turns.where(giving).groupBy("conv_id", block(height).alias("_block"))
             .agg(*[total.alias(f"_{name}") for name, total in totals.items()]))
    return (turns.withColumn("_block", block(height)).join(given, ["conv_id", "_block"], "left")
            .withColumns({name: F.when(giving, F.col(name)).otherwise(value) for name, value in into.items()})
            .drop("_block", *[f"_{name}" for name in totals]))


def halvings(deepest: int) -> list[int]:
    """Heights of the blocks that are cut at half, the highest first."""
    height, found = LEAF, []
    while height <= deepest:
        height *= 2
        found.insert(0, height)
    return found


def named(turns: DataFrame, heights: list[int]) -> DataFrame:
    """Add the name of the prefix that ends with each turn."""
    turns = turns.withColumns({n: F.lit(0).cast("long") for n in NAME})
    long = turns.where(F.col("n_turns") >= LEAF)
    for height in heights:
        # The name of a cut is the name above its block and all turns of the upper half.
        long = written(carried(long, height, ~lower(height), {f"cut_{n}": F.bit_xor(f"item_{n}") for n in NAME},
                               {n: F.col(n).bitwiseXOR(F.coalesce(f"_cut_{n}", F.lit(0))) for n in NAME}), "trie_cuts")
    turns = turns.where(F.col("n_turns") < LEAF)
    turns = turns.unionByName(long) if heights else turns
    above = Window.partitionBy("conv_id", block(LEAF)).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return turns.withColumns({n: F.col(n).bitwiseXOR(F.bit_xor(f"item_{n}").over(above)) for n in NAME})


def with_totals(turns: DataFrame, value: str, heights: list[int]) -> DataFrame:
    """Replace ``value`` by its sum over each turn and all later ones of its conversation."""
    below = Window.partitionBy("conv_id", block(LEAF)).orderBy(F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, 0)
    turns = turns.withColumn("own", F.col(value)).withColumn(value, F.sum(value).over(below))
    if not heights:
        return turns.drop("own")
    long = turns.where(F.col("n_turns") >= LEAF)
    for height in reversed(heights):
        long = written(carried(long, height, lower(height), {"graft": F.sum("own")},
                               {value: F.col(value) + F.coalesce("_graft", F.lit(0))}), "trie_grafts")
    return turns.where(F.col("n_turns") < LEAF).unionByName(long).drop("own")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """``(name, ends_sha256)``: a digest of the ascending, comma-joined ids that end at a node.

    Ids are listed per range, so that a list stays short; the lists of one node
    then run through its digest one after another.
    """
    lists = (ends.groupBy(*NAME, F.floor(F.col("conv_id") / RANGE).alias("range"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
             .repartition(*NAME).sortWithinPartitions(*NAME, "range"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(name: tuple[int, int], digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([name[0]]), pa.array([name[1]]), pa.array([digest.hexdigest()])], [*NAME, "ends_sha256"])

        last, digest, done = None, None, []
        for batch in batches:
            for *name, ids in zip(*[batch.column(c).to_pylist() for c in (*NAME, "ids")]):
                if name == last:
                    digest.update(b",")
                else:
                    if last is not None:
                        done.append(row(last, digest))
                    last, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if last is not None:
            yield row(last, digest)

    return lists.select(*NAME, "ids").mapInArrow(run, "name_a long, name_b long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id`` (the smallest member: a conversation that starts so),
    ``depth`` (turns), ``parent_conv_id`` (the parent node's ``conv_id``, null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes in the subtree), ``saved_tokens`` (words that needn't be read again
    when all conversations of the subtree share their prefixes) and ``ends_sha256``
    (digest of the ids of members that end here). A subtree includes its top.

    Null roles and texts are empty. ``conversations`` may list further
    ``conv_id`` without any turns: they are members of the root. Rows without a
    ``conv_id`` are left out, repeated rows are turns of their own, other columns are
    ignored, and without any conversation there is no node.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    none = F.lit(0).cast("long")
    turns = in_order(turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        *[F.xxhash64(F.lit(i), role, text).alias(f"item_{n}") for i, n in enumerate(NAME)]), F.col("item_name_a"))
    depth = F.col("place") + 1
    turns = written(turns.select("conv_id", depth.alias("depth"), "words", *[
        F.xxhash64(depth, f"item_{n}").alias(f"item_{n}") for n in NAME]), "turns")
    sizes = turns.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    if conversations is not None:
        bare = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", none.alias("n_turns"))
        sizes = sizes.unionByName(bare).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    # Every conversation starts at the root, which has no text.
    roots = sizes.select("conv_id", *[none.alias(c) for c in ("depth", "words", *[f"item_{n}" for n in NAME])])
    turns = turns.unionByName(roots).join(sizes, "conv_id")
    heights = halvings(sizes.agg(F.coalesce(F.max("n_turns"), F.lit(0))).first()[0])
    turns = written(named(turns, heights), "trie_names")

    # The smallest member owns a node, and with it all nodes further down its own path.
    owners = written(
        turns.groupBy(*NAME, "depth").agg(F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("deepest"))
        .groupBy("conv_id").agg(F.min("depth").alias("owned_from"),
                                F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf")), "trie_owners")
    turns = turns.join(owners, "conv_id", "left").fillna({"leaf": 0})
    shared = F.when(F.coalesce(F.col("depth") >= F.col("owned_from"), F.lit(False)), 0).otherwise(F.col("words"))
    child = (F.col("depth") + 1 >= F.col("owned_from")) & (F.col("depth") < F.col("n_turns"))
    turns = with_totals(turns.withColumn("saved", shared).withColumn("child", F.coalesce(child, F.lit(False)).cast("long")),
                        "saved", heights)
    nodes = written(
        turns.groupBy(*NAME, "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("child").alias("n_children"),
            F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
            *[F.min_by(f"item_{n}", "conv_id").alias(f"item_{n}") for n in NAME]), "trie_nodes")
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                           *[F.col(n).alias(f"parent_{n}") for n in NAME])
    nodes = (nodes.withColumns({f"parent_{n}": F.col(n).bitwiseXOR(F.col(f"item_{n}")) for n in NAME})
             .join(parents, ["depth", *[f"parent_{n}" for n in NAME]], "left"))
    ends = digests_of_ends(turns.where(F.col("depth") == F.col("n_turns")).select("conv_id", *NAME))
    return nodes.join(ends, NAME, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
