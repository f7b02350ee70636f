"""Count what conversations share: a trie of their common beginnings.

The distinct conversations are sorted by the digests of their turns, so that those
with a common beginning are neighbours, and cut into shards.  A shard writes its part
of the trie as balanced parentheses, one pair per node.  The excess of open
parentheses is kept with its least value per block and per group of blocks (a range
min-max tree), so that the closing parenthesis of a node, and with it the node's
subtree, is found without reading the blocks in between.  Leaves are neighbouring
pairs: their rank at both ends of a subtree gives its leaves, and running totals give
its savings.

Nodes on the path that ends one shard and begins the next lie in both.  Only such
shared spines have several parts, which are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.batches import small
from tablefit.llm.stored import stored

WIDTH = 16  # bytes of a turn's digest
BLOCK = 64  # parentheses
SHARD = 200_000  # nodes, about, that a task holds at a time
_NOBODY = np.iinfo(np.int64).max
_NO_IDS = hashlib.sha256().hexdigest()


class Parentheses:
    """Trees as balanced parentheses; ``bits`` is true where one opens."""

    def __init__(self, bits: np.ndarray, block: int = BLOCK):
        self._block = block
        blocks = -(-len(bits) // block)
        self._leaves_at = 1 << max(blocks - 1, 0).bit_length()
        self._excess = np.full(self._leaves_at * block, len(bits) + 1)
        self._excess[: len(bits)] = np.cumsum(np.where(bits, 1, -1))
        levels = [self._excess.reshape(-1, block).min(axis=1)]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        self._least = np.concatenate([[0], *reversed(levels)])  # node i has the children 2i and 2i + 1
        self._opened = np.append(0, np.cumsum(bits))
        self._pairs = np.append(0, np.cumsum(bits & ~np.append(bits[1:], True)))

    def _scan(self, start: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to the end of its block with an excess under ``below``, or -1."""
        found, left = np.full(len(start), -1), np.arange(len(start))
        for step in range(self._block):
            at = start[left] + step
            inside = at // self._block == start[left] // self._block
            left, at = left[inside], at[inside]
            hit = self._excess[at] < below[left]
            found[left[hit]] = at[hit]
            left = left[~hit]
            if not len(left):
                break
        return found

    def findclose(self, opened: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at the given places close."""
        below = self._excess[opened]
        closed = self._scan(opened, below)
        far = np.flatnonzero(closed < 0)
        node, below = opened[far] // self._block + self._leaves_at, below[far]
        up = np.arange(len(far))
        while len(up):
            beside = (node[up] % 2 == 0) & (self._least[node[up] ^ 1] < below[up])
            node[up] = np.where(beside, node[up] + 1, node[up] // 2)
            up = up[~beside]
        while len(down := np.flatnonzero(node < self._leaves_at)):
            left = 2 * node[down]
            node[down] = left + (self._least[left] >= below[down])
        closed[far] = self._scan((node - self._leaves_at) * self._block, below)
        return closed

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Parentheses opened before each place."""
        return self._opened[place]

    def leaf_rank(self, place: np.ndarray) -> np.ndarray:
        """Leaves opened before each place."""
        return self._pairs[place]


def _least_of(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value of each range, from the least of all ranges of 1, 2, 4, ... values."""
    power = np.frexp(ends - starts)[1] - 1
    found, width = np.empty(len(starts), values.dtype), 1
    for level in range(int(power.max(initial=-1)) + 1):
        some = power == level
        found[some] = np.minimum(values[starts[some]], values[ends[some] - width])
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return found


def _shared(one: bytes | None, other: bytes | None) -> int:
    """Turns with which both paths begin; -1 if there is no other path."""
    if one is None or other is None:
        return -1
    most = min(len(one), len(other)) // WIDTH
    low = 0
    while low < most:  # the least number of turns that differ lies above low
        step = 1
        while low + step <= most and one[low * WIDTH : (low + step) * WIDTH] == other[low * WIDTH : (low + step) * WIDTH]:
            low, step = low + step, 2 * step
        if step == 1:
            break
    return low


_NAMES = ["node", "parent", "shared", "conv_id", "depth", "parent_conv_id", "parent_shared", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
_KINDS = "binary binary boolean long long long boolean long long long long string".split()
_SQL = ", ".join(f"{n} {k}" for n, k in zip(_NAMES, _KINDS, strict=True))


def _subtrie(before: bytes | None, rows: list[dict], after: bytes | None) -> pa.RecordBatch:
    """The nodes of sorted conversations; ``before`` and ``after`` are the paths next to them."""
    digests, parents, depths, sizes, ends = [], [], [], [], {}
    turns, spine, path = [], [], None
    for row in rows:
        common = _shared(path, row["path"])
        turns += [len(spine) - common - 1, len(row["path"]) // WIDTH - common] if spine else [0, len(row["path"]) // WIDTH + 1]
        path, own = row["path"], np.frombuffer(row["sizes"], np.int64).tolist()
        del spine[common + 1 :]
        for depth in range(common + 1, len(own) + 1):
            above = digests[spine[-1]] if depth else b""
            parents.append(spine[-1] if depth else -1)
            digests.append(hashlib.md5(above + path[(depth - 1) * WIDTH : depth * WIDTH]).digest() if depth else bytes(WIDTH))
            depths.append(depth)
            sizes.append(own[depth - 1] if depth else 0)
            spine.append(len(digests) - 1)
        ends[spine[-1]] = row
    n = len(digests)
    parents, depths, sizes = np.array(parents), np.array(depths), np.array(sizes)
    tree = Parentheses(np.repeat(np.arange(len(turns) + 1) % 2 == 1, [*turns, len(spine)]))
    opened = np.searchsorted(tree.rank(np.arange(2 * n + 1)), np.arange(1, n + 1)) - 1
    closed = tree.findclose(opened)
    first, beyond = np.arange(n), tree.rank(closed)

    def subtree(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[beyond] - total[first]

    weight, least = np.zeros(n, np.int64), np.full(n, _NOBODY)
    at = list(ends)
    weight[at], least[at] = [r["n"] for r in ends.values()], [r["conv_id"] for r in ends.values()]
    members, smallest = subtree(weight), _least_of(least, first, beyond)
    # The first path's beginning was counted by the shard before.
    inherited, passed_on = _shared(before, rows[0]["path"]), _shared(path, after)
    fresh = first > inherited
    leaves = tree.leaf_rank(closed) - tree.leaf_rank(opened)
    if passed_on == len(spine) - 1:
        leaves[spine] -= 1
    shared = ~fresh
    shared[spine[: passed_on + 1]] = True
    above = np.maximum(parents, 0)
    ids = [_NO_IDS] * n
    for node, row in ends.items():
        ids[node] = row["ids"]
    top = parents < 0
    columns = [
        pa.array(digests, pa.binary()),
        pa.array([digests[p] for p in above], pa.binary()),
        pa.array(shared),
        pa.array(smallest),
        pa.array(depths, pa.int64()),
        pa.array(smallest[above], mask=top),
        pa.array(shared[above] & ~top),
        pa.array(members),
        pa.array(np.bincount(parents[fresh & ~top], minlength=n).astype(np.int64)),
        pa.array(leaves),
        pa.array(subtree(members * sizes) - subtree(sizes * fresh)),
        pa.array(ids),
    ]
    return pa.record_batch(columns, _NAMES)


def _subtries(nodes: int):
    """The trie of each shard; its neighbours' paths come along as rows without conversations."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held, size = None, None, [], 0
        for batch in small(batches):
            for row in batch.to_pylist():
                if row["shard"] != shard or size >= nodes or not row["n"]:
                    if held:
                        yield _subtrie(before, held, row["path"] if row["shard"] == shard else None)
                        before = held[-1]["path"]
                    before = before if row["shard"] == shard else None
                    shard, held, size = row["shard"], [], 0
                if row["n"]:
                    held.append(row)
                    size += len(row["path"]) // WIDTH + 1
                else:
                    before = row["path"]
        if held:
            yield _subtrie(before, held, None)

    return rows


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's turn digests and text sizes, one after another."""
    names = ["conv_id", "path", "sizes"]
    conv, path, sizes = None, [], []

    def row() -> tuple:
        return conv, b"".join(path), np.array(sizes, np.int64).tobytes()

    for batch in batches:
        done = []
        for new, digest, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if new != conv:
                done += [row()] if conv is not None else []
                conv, path, sizes = new, [], []
            if digest is not None:
                path.append(digest)
                sizes.append(size)
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names)
    if conv is not None:
        yield pa.record_batch([pa.array([c]) for c in row()], names)


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per distinct conversation: its smallest id, its number of copies and the digest of their ids."""
    names = ["conv_id", "n", "ids"]
    path, least, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for new, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if new != path:
                done += [(least, n, digest.hexdigest())] if n else []
                path, least, n, digest = new, conv, 0, hashlib.sha256()
            digest.update(f",{conv}".encode() if n else str(conv).encode())
            n += 1
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names)
    if n:
        yield pa.record_batch([pa.array([least]), pa.array([n]), pa.array([digest.hexdigest()])], names)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, nodes: int = SHARD) -> DataFrame:
    """The trie of all conversations' beginnings, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by number, null first, then by role and text digest; a null role or
    text counts as empty.  ``conversations`` may name further ids (``conv_id``) of
    conversations without turns.  Rows without a conversation id are left out.

    A node stands for the conversations that begin with the same turns, its ``depth`` of
    them; the root has none.  Returns ``conv_id`` (the smallest of them), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree, itself included), ``saved_bytes`` (text bytes that
    need no second reading in its subtree: of each node, those of its last turn times the
    conversations beyond the first) and ``ends_sha256`` (digest of the ids of those that
    end there, ascending and joined by commas).

    Texts are never shuffled, only their digests.  A task holds the digests of one
    conversation, 24 bytes a turn, and those of about ``nodes`` nodes.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")
    )
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        said = said.unionByName(silent, allowMissingColumns=True)
    in_order = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "digest", "size")
    paths = stored(in_order.mapInArrow(_paths, "conv_id long, path binary, sizes binary"))
    ended = paths.select(F.sha2("path", 256).alias("end"), "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    distinct = paths.join(ended.mapInArrow(_copies, "conv_id long, n long, ids string"), "conv_id")
    sharded = stored(distinct.repartitionByRange("path").withColumn("shard", F.spark_partition_id()))
    # The last path of the shard before and the first one of the shard after; one row per shard.
    edges = sharded.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    beside = Window.orderBy("shard")
    edges = edges.select("shard", F.array(F.lag("high").over(beside), F.lead("low").over(beside)).alias("paths"))
    edges = edges.select("shard", F.explode("paths").alias("path"), F.lit(0).cast("long").alias("n")).where("path IS NOT NULL")
    rows = sharded.unionByName(edges, allowMissingColumns=True)
    parts = stored(rows.repartition("shard").sortWithinPartitions("shard", "path").mapInArrow(_subtries(nodes), _SQL))
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    ids = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS)).alias("ends_sha256")
    firsts = [F.first(c).alias(c) for c in ("parent", "depth", "parent_shared", "parent_conv_id")]
    spines = stored(parts.where("shared").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *firsts, *totals, ids))
    every = parts.where("NOT shared").drop("shared").unionByName(spines)
    above = spines.selectExpr("node AS parent", "conv_id AS spine_conv_id", "true AS parent_shared")
    out = ["n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return every.join(above, ["parent", "parent_shared"], "left").select(
        "conv_id", "depth", F.coalesce("spine_conv_id", "parent_conv_id").alias("parent_conv_id"), *out
    )
