"""The prefix trie of a table of conversations: which openings they share, and what caching these would save.

Conversations are dealt in ranges of conv_id to shards of bounded size.  A shard keeps
an index of vertical bitmaps: for each (position, turn) the set of its conversations
that have this turn there, one bit each.  Going down from the root, a node's own bitmap
intersected with the entries of the next position gives its children.  Bits set count a
node's conversations and those that end there make up its list of ends.

A node that several shards meet has the same path digest in each, so counts are added
and lists of ends, being ranges of ids, follow one another.  No step gathers the
conversations of a node, however many share it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sentinela.llm.text import count_words
from sentinela.session import checkpoint_root

#: A shard is full at this many conversations, or turns of them.
SHARD = 4096
SHARD_TURNS = 100_000

_LONG = pa.int64()
LOCAL = pa.schema({
    "shard": _LONG, "node": _LONG, "last": _LONG, "above": _LONG, "path": pa.binary(), "depth": _LONG,
    "conv_id": _LONG, "n_convs": _LONG, "words": _LONG, "tokens": _LONG, "ends": pa.string()})


def _lowest(bits: int) -> int:
    """The position of the lowest bit set in ``bits``."""
    return (bits & -bits).bit_length() - 1


def shard_trie(shard: list[tuple[int, list[tuple[bytes, int]]]]) -> list[dict]:
    """The trie of the conversations of ``shard``, (conv_id, [(turn, words)]) by rising conv_id, in preorder.

    ``last`` is the index of a node's last descendant, ``above`` its parent's, and
    ``tokens`` sums conversations times words over its subtree.
    """
    at: dict[tuple[int, bytes], int] = defaultdict(int)
    over: dict[int, int] = defaultdict(int)
    for i, (_, turns) in enumerate(shard):
        over[len(turns)] |= 1 << i
        for position, (turn, _) in enumerate(turns):
            at[position, turn] |= 1 << i

    nodes, open_ = [], [((1 << len(shard)) - 1, 0, b"", 0, -1)]
    while open_:
        members, depth, path, words, above = open_.pop()
        ends, left, here = members & over[depth], members & ~over[depth], len(nodes)
        ids = []
        while ends:
            ids.append(str(shard[_lowest(ends)][0]))
            ends &= ends - 1
        nodes.append({
            "shard": shard[0][0], "node": here, "last": here, "above": above, "path": path, "depth": depth,
            "conv_id": shard[_lowest(members)][0], "n_convs": members.bit_count(), "words": words,
            "tokens": members.bit_count() * words, "ends": ",".join(ids) or None})
        while left:
            turn, size = shard[_lowest(left)][1][depth]
            child = left & at[depth, turn]
            left ^= child
            open_.append((child, depth + 1, hashlib.md5(path + turn).digest(), size, here))
    for node in reversed(nodes[1:]):
        above = nodes[node["above"]]
        above["last"] = max(above["last"], node["last"])
        above["tokens"] += node["tokens"]
    return nodes


def _shards(rows: Iterator[tuple], most: int) -> Iterator[list]:
    """Rows (conv_id, turn digest, words), sorted by conversation, as full shards; a row without turn adds none."""
    shard, turns = [], 0
    for conv_id, found in groupby(rows, itemgetter(0)):
        shard.append((conv_id, [(turn, words) for _, turn, words in found if turn is not None]))
        turns += len(shard[-1][1])
        if len(shard) >= most or turns >= SHARD_TURNS:
            yield shard
            shard, turns = [], 0
    if shard:
        yield shard


def _shard_tries(found: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in found for row in zip(*(column.to_pylist() for column in batch.columns)))
    for shard in _shards(rows, most):
        yield from pa.Table.from_pylist(shard_trie(shard), LOCAL).to_batches(2000)


def _subtrees(found: pa.Table) -> pa.Table:
    """For the nodes of one shard, what it adds to their children, leaves and saved tokens in the whole trie.

    A node that several shards meet is counted by the first of them alone.
    """
    found = found.sort_by("node")
    node, last, above, tokens, words = (found.column(c).to_numpy() for c in ("node", "last", "above", "tokens", "words"))
    mine = found.column("home").to_numpy() == found.column("shard").to_numpy()
    leaf = mine & ~found.column("inner").to_numpy()
    below = lambda x: (total := np.concatenate([[0], np.cumsum(x)]))[last + 1] - total[node]
    conv_id = found.column("first_conv").to_numpy()
    return pa.table({
        "path": found.column("path"),
        "parent_conv_id": pa.array(conv_id[above], mask=~mine | (above < 0)),
        "n_children": np.bincount(above[mine & (above >= 0)], minlength=len(node)),
        "n_leaves": below(leaf.astype(np.int64)),
        "saved_tokens": tokens - below(np.where(mine, words, 0)),
    })


def _end_digests(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each path's ends; its rows come one after another, in the order of their ids."""
    rows = (row for batch in found for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    done: list[tuple[bytes, str]] = []
    for path, parts in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, ends in parts:
            digest.update(b"," + ends.encode())
        done.append((path, digest.hexdigest()))
        if len(done) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "ends_sha256"])
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns, role and text, of the conversations
    that begin with them; the root, of depth 0, for all.  Columns: conv_id (smallest of the
    node's conversations), depth, parent_conv_id (that of its
    parent; null for the root), n_convs, n_children, n_leaves (nodes without children in
    its subtree, itself included), saved_tokens (words that needn't be read again if every
    shared turn in the subtree is kept after its first reading), ends_sha256 (digest of
    the ids, in order, of the conversations that end at the node) and path (digest of the opening).

    Turns go by their number, null first, then by digest.  Null roles and texts are taken
    as empty, repeated rows as repeated turns.  ``conversations`` (conv_id) may name more
    conversations, which have no turns unless ``turns`` has them.  Rows without conv_id belong
    to no conversation and are left out.  No conversations give no rows.

    Texts are read once and not moved.  A task holds one shard of up to ``shard``
    conversations, or a longer single one, as digests.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.col("turn").alias("number"), turn.alias("turn"), count_words(text).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), "number", "turn", "words").where("conv_id is not null").checkpoint()

    dealt = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "number", "turn")
    local = dealt.select("conv_id", "turn", "words").mapInArrow(partial(_shard_tries, most=shard), from_arrow_schema(LOCAL)).checkpoint()
    nodes = local.groupBy("path").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("first_conv"), F.sum("n_convs").alias("n_convs"),
        F.min("shard").alias("home"), F.max(F.col("last") > F.col("node")).alias("inner"))
    parts = (
        local.select("shard", "node", "last", "above", "path", "words", "tokens").join(nodes.select("path", "first_conv", "home", "inner"), "path")
        .groupBy("shard").applyInArrow(_subtrees, "path binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"))
    sums = parts.groupBy("path").agg(F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = (
        local.where("ends is not null").repartition("path").sortWithinPartitions("path", "shard")
        .select("path", "ends").mapInArrow(_end_digests, "path binary, ends_sha256 string"))
    return nodes.join(sums, "path").join(ends, "path", "left").select(
        F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), F.lower(F.hex("path")).alias("path"))
