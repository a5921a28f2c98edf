"""Token alignment, suffix-tree scores and the prefix trie against plain brute force."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import prefix_trie, suffix_tree, token_alignment

WORD = "[^\x20\x09-\x0D]+"
# Invented texts with odd spaces, special strings, long words and non-ASCII letters.
TEXTS = [
    "The cat sat on the mat, the end.", "the cat sat", "", None, " leading", "trailing ", "double  space", "a\t b \n c",
    "tab\tand\nline", "<|endoftext|> and </s> are plain text", "Straße İstanbul ﬁn 日本語 🎉 é", "  x 　 y",
    "word " * 3000, "x" * 5000, "The cat sat on the mat, the end.", "don't we'll  1234 567", "   ", "a", "▁ piece marks",
]


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, count long, pair string")


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_by_hand(files) -> list[tuple]:
    """Whole texts encoded at once, every pair of tokens compared."""
    with open(files[0]) as a, open(files[1], "rb") as b:
        tokenizers = token_alignment.Aligner(a.read(), b.read())
    found, documents_with = [], Counter()
    for text in TEXTS:
        ids = [tokenizers.first.encode(" " + (text or ""), add_special_tokens=False).ids,
               tokenizers.second.encode(text or "")]
        tokens = [[vocabulary[i] for i in some]
                  for vocabulary, some in zip((tokenizers.first_bytes, tokenizers.second_bytes), ids)]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            found.append(None)
            continue
        a, b = ([0, *np.cumsum([len(t) for t in some]).tolist()] for some in tokens)
        links, start = [], 0
        for i in range(len(ids[0])):
            while b[start + 1] <= a[i]:
                start += 1
            j = start
            while j < len(ids[1]) and b[j] < a[i + 1]:
                links.append((ids[0][i], ids[1][j]))
                j += 1
        shared = sorted(set(a) & set(b))
        groups = ";".join("|".join(",".join(map(str, some[ends.index(s):ends.index(e)])) for some, ends in zip(ids, (a, b)))
                          for s, e in zip(shared, shared[1:]))
        found.append((*map(len, ids), len(shared) - 1, links, groups))
        documents_with.update(set(links))
    highest = defaultdict(int)
    for (a, _), n in documents_with.items():
        highest[a] = max(highest[a], n)
    return [(i, 0, 0, 0, 0, "", 0, 0) if x is None else
            (i, *x[:3], len(x[3]), hashlib.sha256(x[4].encode()).hexdigest(),
             sum(documents_with[link] == highest[link[0]] for link in x[3]), sum(documents_with[link] for link in x[3]))
            for i, x in enumerate(found)]


@pytest.mark.parametrize("most_sent", [10**6, 0])
def test_tokens_align_as_by_hand(spark, files, most_sent):
    rows = texts(spark, [(i, t, 1, "x") for i, t in enumerate(TEXTS)])
    aligned = token_alignment.align(rows, *files)
    got = token_alignment.with_pair_counts(aligned, most_sent).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect())) == aligned_by_hand(files)


def test_groups_can_be_kept_and_no_rows_align_to_none(spark, files):
    rows = texts(spark, [(1, "one two", 1, "x")])
    row = token_alignment.align(rows, *files, keep_groups=True).first()
    assert hashlib.sha256(row["groups"].encode()).hexdigest() == row["groups_sha256"]
    assert token_alignment.with_pair_counts(token_alignment.align(rows.where("false"), *files)).count() == 0


def tokens(text):
    return re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)})) + [None]


def test_tree_scores_every_text(spark):
    rows = texts(spark, [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "the cat sat", 1, "x")])
    training = rows.where("doc_id % 3 <> 1")
    got = suffix_tree.score_texts(rows, training)
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 3 != 1 for w in tokens(t))
    total = sum(counts.values())
    assert got.count() == len(TEXTS) + 1
    for r in got.where("doc_id is not null").collect():
        words = tokens(TEXTS[r["doc_id"]])
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
        # Words keep their share of the counts, whatever the tree makes of them.
        if all(counts[w] for w in words):
            assert r["score"] > sum(math.log10(suffix_tree.COUNT_SHARE * counts[w] / total) for w in words)


def test_tree_gives_each_history_a_whole_distribution(spark):
    lines = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog"] * 40
    rows = texts(spark, [(i, t, 1, "x") for i, t in enumerate(lines)])
    seen = suffix_tree.gather(rows).where(f"kind = {suffix_tree.WINDOWS}").select("key", "count")
    tree = suffix_tree.grow(seen)
    assert any(len(states) for _, _, states, _ in tree[1])
    for history in (b"t the ", b"dog sa", b"zzzzzz", b"\xff" * 6):
        # The nearest symbol stands highest.
        context = sum(c << (8 * (i + 1)) for i, c in enumerate(history))
        chances = 10 ** suffix_tree.log_chances(tree, context | np.arange(256))
        assert chances.sum() == pytest.approx(1)
    at = sum(c << (8 * (i + 1)) for i, c in enumerate(b"he cat"))
    assert 10 ** suffix_tree.log_chances(tree, np.array([at | ord(" ")]))[0] > 0.9


def test_tree_without_training_rows(spark):
    rows = texts(spark, [(1, "some words", 1, "x"), (2, None, 1, "x")])
    got = {r["doc_id"]: r for r in suffix_tree.score_texts(rows, rows.where("false")).collect()}
    assert (got[1]["n_tokens"], got[1]["n_known"], got[1]["train_tokens"], got[1]["base_score"]) == (3, 0, 0, 0)
    assert got[2]["score"] == pytest.approx(-math.log10(256))


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below, rows = defaultdict(list), []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(WORD, node[-1][1])) if node else 0
        leaves = sum(x[0] for x in below[node]) or 1
        saved = (len(members[node]) - 1) * words + sum(x[1] for x in below[node])
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below[node]), leaves, saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
        if node:
            below[node[:-1]].append((leaves, saved))
    return rows


@pytest.mark.parametrize("leaf", [64, 2])
def test_trie_equals_all_prefixes(spark, monkeypatch, leaf):
    monkeypatch.setattr(prefix_trie, "LEAF", leaf)
    monkeypatch.setattr(prefix_trie, "RANGE", 4)
    # Made-up chat turns: shared beginnings, copies, one long conversation, nulls and one without turns.
    start = [("system", "be kind"), ("user", "hello there"), ("", "")]
    conversations = {c: start[:c % 4] + [("user", f"turn {i} {c % 3}") for i in range(c % 5)] for c in range(40)}
    conversations |= {90: start * 5, 91: start * 5 + [("user", "more")], 92: []}
    rows = [(c, None if i == 0 and c % 2 else i, role or None, text or None, c)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 1)],
                                  "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie.build_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(trie_by_hand(conversations), key=str)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(turns).count() == 0
