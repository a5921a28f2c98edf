"""Document operators against brute-force versions, on small rows built here."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import curriculum, lines, packing, quality, repeats, sharding, shingle_join, toxicity

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars int"


def corpus(seed: int = 1, count: int = 60) -> list[tuple]:
    """Random words with copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=30))
    for i in range(0, count, 3):
        texts.append(texts[i])
        near = texts[i].split(" ")
        near[rng.randrange(len(near))] = "Changed"
        texts.append(" ".join(near))
        texts.append(f"{texts[i + 1]}\n{passage}\n{texts[i + 2]}")
    texts += [None, None, "", "  \n\t ", "one", "One two", "ha " * 300, " ".join(rng.choices(words, k=6000))]
    rows = [(i, t, rng.choice(["a", "b", "c", None]), "en", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[3], (5, "a repeated id", None, None, None), (None, texts[1], "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


def test_packing_places_every_token_once(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        texts[(r["doc_id"], np.array(ids, "<u4").tobytes())] += 1
    pieces = packing.pack(packing.tokenised(docs), window=256, cells=32).collect()
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
        assert any(i == p["doc_id"] and ids[4 * p["start"]:][:4 * p["length"]] == bytes(p["ids"]) for i, ids in texts)
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
    filled = [sum(p["length"] for p in own) for own in sequences.values()]
    assert max(filled) <= 256 and sum(x < 256 for x in filled) <= 1
    assert sum(filled) == sum(len(ids) // 4 * n for (_, ids), n in texts.items())


def test_packing_keeps_the_written_order(spark, tmp_path):
    import corpus_pipeline
    # Later documents are longer, so readers take their files first. Each comes twice.
    rows = [(i // 2, "word " * (20 + i // 20)) for i in range(12000)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(4, "doc_id").sortWithinPartitions(
        "doc_id").write.parquet(f"{tmp_path}/docs")
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(p["length"] for p in pieces) == sum(text.count("word") + 1 for _, text in rows)
    latest = 0
    for _, own in sorted(sequences.items()):
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        assert sum(p["length"] for p in own) <= 4096
        assert len({p["doc_id"] for p in own}) == len(own)
        # A range holds 2048 rows of 1024 documents.
        assert min(p["doc_id"] for p in own) > latest - 1024
        latest = max(latest, *[p["doc_id"] for p in own])


def test_repeated_strings_match_brute_force(docs):
    length = 60
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        expected[(doc, bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), runs)] += 1
    found = repeats.remove_repeats(docs, length=length, trigger=16)
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in found.collect()) == expected


def test_shingle_groups_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = (r["text"] or "").replace("Changed", "changed").replace("One", "one").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None)
                for g in group}
    expected = Counter((r["doc_id"], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, shingle_join.link_documents(docs).collect())) == expected


@pytest.mark.parametrize("members", [40, 80])
def test_two_groups_of_near_copies_are_not_paired_all_with_all(spark, members):
    # Two groups below the least similarity; one member of each is linked to the other's.
    rng = random.Random(6)
    own = [[rng.randrange(2**60) for _ in range(n)] for n in (300, 80, 80)]
    sets = []
    for i in range(2 * members):
        sets.append((i, i % 2, sorted(own[0] + own[1 + i % 2] + [rng.randrange(2**60) for _ in range(5)])))
    sets += [(1000, 2, sets[0][2][:-1]), (1001, 3, sets[1][2][:-1])]
    sets = spark.createDataFrame(sets, "set_id long, root long, shingles array<long>")
    pairs = shingle_join.sharing_rare_shingles(sets.select("set_id", "root"), sets.drop("root"))
    found = set(map(tuple, pairs.collect()))
    assert {(0, 1000), (1, 1001)} <= found
    assert len(found) <= 3 * members


def test_components_that_share_a_signature_are_found(spark):
    members = spark.createDataFrame([(s, i) for s in (7, 8) for i in range(50)] + [(8, 60), (9, 61), (9, 62)],
                                    "signature long, set_id long")
    sets = spark.range(70).withColumnRenamed("id", "set_id")
    roots = spark.createDataFrame([(i, 0) for i in range(50)] + [(61, 61), (62, 61)], "node long, root long")
    found = shingle_join.components_that_meet(members, sets, roots)
    assert sorted(map(tuple, found.select("set_id", "root").collect())) == [(i, 0) for i in range(50)] + [(60, 60)]


def test_only_texts_that_may_be_chosen_are_moved(spark):
    texts = spark.range(5000).select(F.xxhash64("id").alias("text_key"))
    chosen = texts.limit(100).localCheckpoint()
    found = {r["text_key"] for r in shingle_join.maybe_chosen(texts, chosen).collect()}
    assert {r["text_key"] for r in chosen.collect()} <= found
    assert len(found) < 200


def test_sets_with_company_move_their_shingles_once(spark, capsys):
    rows = spark.createDataFrame([(i, i, i, 60, 2**62, list(range(60))) for i in range(4)],
                                 "doc_id long, text_key long, set_id long, n_shingles long, edge long, offered array<long>")
    chosen = shingle_join.sets_with_company(rows)
    assert len(chosen.collect()) == 4
    chosen.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_links_among_many_documents_with_one_passage_are_found(spark):
    rng = random.Random(4)

    def words(count: int) -> str:
        return " ".join(f"w{rng.randrange(10**9)}" for _ in range(count))

    passage = words(300)
    rows = [(i, f"{passage} {words(110)}") for i in range(60)]
    rows += [(100 + i, f"{passage} {words(36)}") for i in range(3)]
    found = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {
        i: min(i, 100) for i, _ in rows}


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"own text of page {i} is long enough\n Subscribe now \n\nlast words {i}", f"site{i % 9}")
            for i in range(40)]
    rows += [(100 + i, "the same page\ncopied everywhere", f"site{i % 9}") for i in range(20)]
    rows += [(200, None, None), (201, "", "site1"), (202, "Subscribe now", None)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert len(texts) == len(rows)
    assert texts[3] == "own text of page 3 is long enough\n\nlast words 3"
    assert texts[105] == "the same page\ncopied everywhere"
    assert texts[200] is None and texts[201] == "" and texts[202] == ""


def test_boilerplate_goes_whatever_its_share(spark):
    menu = "\n".join(f"a long line of the menu, number {i}" for i in range(9))
    rows = [(i, f"{menu}\nown {i}", f"site{i % 9}") for i in range(20)]
    # A page copied as a whole loses the menu, but not its own line.
    rows += [(100 + i, f"{menu}\nthe copied page", f"site{i % 9}") for i in range(20)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {(r["doc_id"], r["text"], r["n_removed"]) for r in found.collect()} == {
        (i, f"own {i}" if i < 100 else "the copied page", 9) for i, *_ in rows}


def test_lines_near_the_threshold_are_counted_exactly(spark):
    rows = [(n, s) for n in range(1, 15) for s in range(n)] * 2
    found = lines.spread_lines(spark.createDataFrame(rows, "line bigint, site bigint"), 8)
    assert {r["line"] for r in found.collect()} == set(range(8, 15))


def test_shards_are_equal_and_slots_gapless(docs):
    found = sharding.shuffle_into_shards(docs.select("doc_id"), shards=7).collect()
    slots: dict = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == docs.count() and len(slots) == 7
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shard_counts_have_exact_margins():
    counts = sharding.partition_shard_counts([5, 0, 17, 100, 1], 16, seed=3)
    assert counts.sum(axis=1).tolist() == [5, 0, 17, 100, 1]
    assert set(counts.sum(axis=0)) == {7, 8}


def test_mix_meets_capped_targets_and_reruns_agree(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate(
        [("a", 10)] * 5 + [("b", 7)] * 100 + [("c", 30)] * 20 + [("d", 3)] * 9 + [(None, 50)] * 4 + [("b", 0)])]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = curriculum.mix_sources(table).collect()
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    targets, open_ = {}, dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            break
        targets |= full
        open_ = {s: w for s, w in open_.items() if s not in full}
    targets |= share
    taken = Counter()
    for r in found:
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["taken"] <= 3 * r["size"]
        assert all(0 <= t <= 1 for t in r["positions"])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in curriculum.mix_sources(table).collect()]


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_score_held_out_texts(spark, label):
    # Texts made up for the test; "zounds" stands in for an insult.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)]
        odd = i % 4 == 0
        if odd and label == "quality":
            words = [w.upper() + "!!" for w in words]
        if odd and label == "toxic":
            words[::9] = ["zounds"] * len(words[::9])
        rows.append((i, " ".join(words)))
        labels.append((i, int(odd == (label == "toxic"))))
    rows += [(900, None), (901, "")]
    labels += [(902, None)]
    run = quality.quality_scores if label == "quality" else toxicity.toxicity_scores
    found = run(spark.createDataFrame(rows, "doc_id bigint, text string"),
                spark.createDataFrame(labels, f"doc_id bigint, {label} int")).collect()
    truth = dict(labels)
    held = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    fold = (5, 0) if label == "quality" else (3, 1)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % fold[0] == fold[1]) for r in found)
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.95


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for found in (packing.pack(packing.tokenised(none)), repeats.remove_repeats(none),
                  shingle_join.link_documents(none), lines.remove_boilerplate(none),
                  sharding.shuffle_into_shards(none), quality.quality_scores(none, labels),
                  toxicity.toxicity_scores(none, labels),
                  curriculum.mix_sources(none.select("doc_id", "source", F.lit(1).cast("bigint").alias("size")))):
        assert found.count() == 0


def test_pipeline_stages_keep_columns_with_clashing_names(spark, docs, tmp_path):
    import corpus_pipeline
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(50)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table = docs.withColumns({c: F.lit(1) for c in ("size", "target", "taken", "n_removed", "set_id", "ids")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, table, str(tmp_path))
        assert found.columns == table.columns, name
        table = corpus_pipeline.written(found, "stage")
    assert corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).count() > 0


def test_pipeline_keeps_unlike_documents_without_ids_of_their_own(spark, tmp_path):
    import corpus_pipeline
    texts = ["one two three four five six", "red green blue black white grey", "a b c d e f g", "north south east west up down"]
    rows = [*zip((None, None, 7, 7), texts), (3, texts[2]), (9, texts[0]), (None, None), (None, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert Counter(map(tuple, kept)) == Counter(
        [(None, texts[0]), (None, texts[1]), (3, texts[2]), (7, texts[3]), (None, None), (None, "")])


def test_pipeline_mixes_documents_with_one_id_on_their_own(spark, tmp_path):
    import corpus_pipeline
    rows = [(5, f"{'word ' * 40}{i}", "a") for i in range(30)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/docs")
    mixed = Counter(map(tuple, corpus_pipeline.mix(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()))
    assert set(mixed) <= set(rows) and mixed.total() <= len(rows) + 1


def test_clashing_input_columns_are_replaced(spark):
    rows = spark.createDataFrame([(i, "a word", "ab"[i % 2], 2) for i in range(9)],
                                 "doc_id bigint, text string, source string, size bigint")
    names = ["target", "source_size", "taken", "shard", "Slot", "n_lines", "n_removed", "_key", "_doc", "share"]
    clashing = rows.withColumns({name: F.lit("mine") for name in names})
    for operator, results in [(curriculum.mix_sources, ["doc_id", "source_size", "target", "taken", "positions"]),
                              (lines.remove_boilerplate, ["doc_id", "text", "n_lines", "n_removed"])]:
        plain, found = (sorted(map(tuple, operator(r).select(*results).collect())) for r in (rows, clashing))
        assert found == plain
    found = sharding.shuffle_into_shards(clashing, shards=2).select("doc_id", "shard", "slot").collect()
    assert sorted((r.shard, r.slot) for r in found) == [(0, i) for i in range(5)] + [(1, i) for i in range(4)]
