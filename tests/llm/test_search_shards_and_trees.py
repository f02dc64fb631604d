"""Ranked search, sharding and the tree of conversations against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fieldscope.llm.lexical_search import search
from fieldscope.llm.prefix_tree import gather_turns, prefix_tree
from fieldscope.llm.virtual_slots import SLOTS, assign_shards, balanced, read_map, store_map


def ranked(docs, items, k=10):
    """Every document scored for every item."""

    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, held in counts:
            score = 0
            for term in terms(text):
                if held[term]:
                    df = sum(term in c for _, c in counts)
                    damping = 25 + 75 * sum(held.values()) * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * damping))
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_search_equals_scoring_everything(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    common = rng.sample(words, 20)
    docs = [(i, " ".join(rng.choice(common if rng.random() < 0.6 else words) for _ in range(rng.randrange(1, 60)))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(5000, None), (5001, ""), (5002, "?! ..."), (5003, "Äpfel W1 w1-W2"), (5004, "w3 " * 3000)]
    items = [(i, docs[i][1] + " w5 w5") for i in range(0, 900, 60)] + [(7, "äpfel Äpfel w2"), (7, None), (None, "W1"), (8, "unheard of")]
    df = spark.createDataFrame(docs, "doc_id int, text string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    expected = sorted(ranked(docs, items), key=repr)
    for tree_docs in (70, 20_000):
        got = search(df.selectExpr("*", "'x' AS n", "1 AS terms").repartition(3), asked, tree_docs=tree_docs)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_search_in_blocks_and_without_rows(spark, monkeypatch):
    docs = [(1, "a b c"), (2, "b c"), (3, "c d e e"), (4, "f"), (5, "g")]
    items = [(1, "a b"), (2, "e c"), (3, "d d d f"), (4, "")]
    df, asked = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr("fieldscope.llm.lexical_search.QUERY_BLOCK", 4)
    assert sorted(map(tuple, search(df, asked, k=2).collect())) == sorted(ranked(docs, items, 2))
    assert search(df.limit(0), asked).collect() == search(df, asked.limit(0)).collect() == []


def test_shards_are_even_and_places_gapless(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, rng.randrange(1, 2000), "kept") for i in range(5000)] + [(i, 90_000, "kept") for i in range(9000, 9003)] + [(17, 5, "again"), (None, None, "no key")]
    df = spark.createDataFrame(rows, "id bigint, size bigint, shard string")
    folder = str(tmp_path / "map")
    before = assign_shards(df, ["id"], "size", 5, folder).toPandas()
    assert len(before) == len(rows)
    loads = before.groupby("shard")["size"].sum()
    assert len(loads) == 5 and loads.max() - loads.min() < 2000
    for _, places in before.groupby("shard")["place"]:
        assert sorted(places) == list(range(len(places)))
    assert set(before["map_version"]) == {1}

    again = assign_shards(df, ["id"], "size", 5, folder).toPandas()
    assert set(again["map_version"]) == {1}
    assert sorted(zip(again["virtual_slot"], again["shard"])) == sorted(zip(before["virtual_slot"], before["shard"]))
    after = assign_shards(df, ["id"], "size", 6, folder).toPandas()
    old, new = (dict(zip(x["virtual_slot"], x["shard"])) for x in (before, after))
    moved = {slot for slot in old if old[slot] != new[slot]}
    assert moved and {new[slot] for slot in moved} == {5}
    loads = after.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 5000
    assert read_map(spark, folder)[0] == 2 and set(read_map(spark, folder, 1)[1]) == set(range(5))


def test_slot_maps(spark, tmp_path):
    folder = str(tmp_path / "map")
    assert read_map(spark, folder) == (0, [])
    assert store_map(spark, folder, [0, 1, 1]) == 1 and store_map(spark, folder, [0, 1, 0]) == 2
    assert read_map(spark, folder) == (2, [0, 1, 0]) and read_map(spark, folder, 1) == (1, [0, 1, 1])
    with pytest.raises(ValueError):
        read_map(spark, folder, 3)
    assert Counter(balanced([0] * 12, 3)) == {0: 4, 1: 4, 2: 4}
    shrunk = balanced([5] * 12, 2, [i % 3 for i in range(12)])
    assert Counter(shrunk) == {0: 6, 1: 6} and all(new == i % 3 for i, new in enumerate(shrunk) if i % 3 < 2)
    empty = spark.createDataFrame([], "id bigint, size bigint")
    assert assign_shards(empty, ["id"], "size", 2, str(tmp_path / "other")).count() == 0
    assert len(read_map(spark, str(tmp_path / "other"))[1]) == SLOTS


def tree_of(conversations):
    """Nodes of all openings, from a table of every opening's members."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def sums(node):
        below = [sums(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), *sums(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_tree_equals_all_openings(spark):
    # Conversations made up for the test, many with the same first turns.
    rng = random.Random(6)
    turns = [("user", "x" * i) for i in range(40)] + [("assistant", "x"), ("", ""), ("a", "bc"), ("ab", "c"), ("user", "ä😀")]
    conversations = {i: [rng.choice(turns[:2] if rng.random() < 0.7 else turns) for _ in range(rng.randrange(7))] for i in range(700)}
    conversations |= {1000 + i: [turns[1], turns[0], turns[1]] for i in range(300)}
    conversations[5000] = [turns[0]] * 70
    df = spark.createDataFrame(list(conversations.items()), "conv_id int, turns array<struct<role: string, text: string>>")
    expected = tree_of(conversations)
    for size in (40, 20_000):
        got = prefix_tree(df.selectExpr("*", "'clash' AS parent", "0 AS depth").repartition(3), tree_conversations=size)
        assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert prefix_tree(df.limit(0)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, "first"), (1, 2, "a", None), (1, 1, "b", "1"), (2, 1, None, None), (None, 1, "a", "b")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(df).collect()}
    assert got == {1: [("", "first"), ("b", "1"), ("a", ""), ("b", "2")], 2: [("", "")]}
