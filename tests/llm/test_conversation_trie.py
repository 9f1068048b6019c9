"""The prefix trie against a plain count of every opening; all turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from sentinela.llm.conversation_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, path string, shard long"


def brute_force(conversations):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) of every opening."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        inner = {m[:-1] for m in members if m}
        rows.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
            sum(len(m) == len(node) + 1 for m in below), sum(m not in inner for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m),
            sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(table, *also):
    rows = prefix_trie(table, *also).drop("path").collect()
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("shard", [3, 4096])
def test_every_opening_is_counted(spark, work, shard):
    rng = random.Random(11)
    conversations = {c * 7 % 101: [(rng.choice("ua"), rng.choice(["hi", "a b", "c  d e"])) for _ in range(rng.randrange(6))] for c in range(60)}
    rows = [(c, i, *t, "x", 1) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(spark.createDataFrame(rows, COLUMNS).repartition(5), ids, shard) == brute_force(conversations)


def test_odd_conversations(spark, work):
    long = [("user", "word " * 9)] * 3000
    rows = [
        (1, 2, None, "b", "x", 1), (1, None, "user", None, "x", 1), (2, 1, "user", "", "x", 1), (2, 2, "", "b", "x", 1),
        (3, 5, "user", "", "x", 1), (3, 5, "user", "", "x", 1), (None, 1, "user", "lost", "x", 1),
        *((9, i, *t, "x", 1) for i, t in enumerate(long))]
    table = spark.createDataFrame(rows, COLUMNS)
    same = [("user", ""), ("", "b")]
    result = {(r.conv_id, r.depth): r for r in prefix_trie(table).collect()}
    small = found(table.where("conv_id is null or conv_id < 9"))
    assert small == brute_force({1: same, 2: same, 3: [("user", "")] * 2})
    assert len(result) == 5 - 1 + 3000 and result[1, 0].n_convs == 4 and result[9, 3000].n_leaves == 1
    assert found(table.limit(0)) == []
    assert found(table.limit(0), spark.createDataFrame([(4,), (4,), (2,)], "conv_id long")) == brute_force({2: [], 4: []})
