"""Group documents whose SimHash fingerprints differ in at most two bits.

Comparing every two fingerprints is out of the question, so some points of the
space serve as anchors, such that each fingerprint has an anchor nearby.  The
anchors come from the binary Golay code: every word of 23 bits lies within three
bits of exactly one of its 4096 codewords.  Two codewords side by side anchor 46
bits of a fingerprint; the other 18 bits only count when fingerprints are compared.

A fingerprint is at home at the one anchor within the covering radius, three bits
in either half, and visits every anchor within that radius plus two bits in all.
Two fingerprints that differ in two bits or fewer then meet at the home of either.

Where very many fingerprints meet at one anchor, they are linked through common
points instead: two of them differ in at most two bits exactly if some point is
within one bit of both, and no point has more than 65 fingerprints that near.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablefit.llm.batches import ranges, runs, small
from tablefit.llm.components import connected_components
from tablefit.llm.stored import stored
from tablefit.session import checkpointed

SEED = 42
APART = 2  # most bits in which linked fingerprints differ
CROWD = 2_000  # fingerprints compared with one another at an anchor
_GENERATOR = 0b110001110101  # of the Golay code of 23 bits
_HALF = (1 << 23) - 1
_PAIRS = 4_000_000  # comparisons held at a time


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a text's shingles of ``words`` words, A-Z in lower case.

    A bit is set if over half of the shingles' hashes have it, repeats counted.  A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(lengths)
    last = ends[min(words, len(parts)) - 1 :] - 1
    first = (ends - lengths)[: len(last)]
    joined = b" ".join(parts)
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    held = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = np.array(hashes[start : start + (1 << 16)], "<u8")
        held += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * held > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder by the code's generator, 0 for a codeword."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (_GENERATOR << bit - 11)
    return words


def _nearby_codewords() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: changes that lead to a codeword, and their bits beyond the covering radius."""
    changes = np.array([sum(1 << b for b in bits) for n in range(APART + 4) for bits in combinations(range(23), n)])
    by = _remainder(changes)
    order = np.argsort(by, kind="stable")
    changes, by = changes[order], by[order]
    starts, ends = runs(by)
    table = np.zeros((2048, (ends - starts).max()), np.int64)
    beyond = np.full(table.shape, APART + 1)
    place = ranges(np.zeros(2048, np.int64), ends - starts)
    table[by, place] = changes
    beyond[by, place] = np.maximum(np.bitwise_count(changes).astype(np.int64) - 3, 0)
    return table, beyond


_CHANGES, _BEYOND = _nearby_codewords()


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each fingerprint visits, as its place in ``prints`` and the anchor."""
    low, high = prints & _HALF, prints >> 23 & _HALF
    by_low, by_high = _remainder(low), _remainder(high)
    near = _BEYOND[by_low][:, :, None] + _BEYOND[by_high][:, None, :] <= APART
    row, a, b = np.nonzero(near)
    return row, low[row] ^ _CHANGES[by_low[row], a] | (high[row] ^ _CHANGES[by_high[row], b]) << 23


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches, 2_000):
        prints = batch.column("print").to_numpy()
        row, anchor = anchors(prints)
        yield pa.record_batch([anchor, prints[row]], ["anchor", "print"])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes: each node with the smallest one that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, root[side], least)
            np.minimum.at(root, side, least)
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _links_of(anchor: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at home at an anchor and all that visit it."""
    starts, ends = runs(anchor)
    size = np.repeat(ends - starts, ends - starts)
    apart = (prints ^ anchor) & (1 << 46) - 1
    home = (np.bitwise_count(apart & _HALF) <= 3) & (np.bitwise_count(apart >> 23) <= 3) & (size > 1)
    rows, first = np.flatnonzero(home), np.repeat(starts, ends - starts)
    a, b = [prints[:0]], [prints[:0]]
    for some in np.split(rows, np.flatnonzero(np.diff(np.cumsum(size[rows]) // _PAIRS)) + 1):
        other = ranges(first[some], size[some])
        own = np.repeat(some, size[some])
        linked = (np.bitwise_count((prints[own] ^ prints[other]).view(np.uint64)) <= APART) & (own != other)
        x, y = spanning_links(prints[own[linked]], prints[other[linked]])
        a.append(x)
        b.append(y)
    return spanning_links(np.concatenate(a), np.concatenate(b))


def _meetings(crowd: int):
    """Links found at each anchor; the fingerprints at a crowded one go on without a partner.

    Rows arrive sorted by anchor.  No more than ``crowd`` rows of one are held.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        full = None  # the crowded anchor whose rows are passing
        for batch in batches:
            new = np.stack([batch.column("anchor").to_numpy(), batch.column("print").to_numpy()])
            if full is not None:
                passing = new[0] == full
                if passing.any():
                    yield pa.record_batch([new[1, passing], pa.nulls(int(passing.sum()), pa.int64())], ["a", "b"])
                    new = new[:, ~passing]
                if not new.shape[1]:
                    continue
                full = None
            held = np.concatenate([held, new], axis=1)
            starts, ends = runs(held[0])
            if not len(starts):
                continue
            large = np.repeat(ends - starts > crowd, ends - starts)
            if large.any():
                yield pa.record_batch([held[1, large], pa.nulls(int(large.sum()), pa.int64())], ["a", "b"])
                full = held[0, -1] if large[-1] else None
            open_from = len(large) if full is not None else starts[-1]
            done = ~large & (np.arange(len(large)) < open_from)
            yield pa.record_batch(list(_links_of(*held[:, done])), ["a", "b"])
            held = held[:, open_from:]
        if held.shape[1]:
            yield pa.record_batch(list(_links_of(*held)), ["a", "b"])

    return rows


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with every point within one bit of it."""
    flips = np.append(np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0)).view(np.int64)
    for batch in small(batches, 10_000):
        prints = batch.column("print").to_numpy()
        yield pa.record_batch([(prints[:, None] ^ flips).ravel(), np.repeat(prints, len(flips))], ["point", "print"])


def near_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (long column ``print``, each once) within two bits."""
    visits = prints.mapInArrow(_visits, "anchor long, print long")
    met = checkpointed(visits.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_meetings(crowd), "a long, b long"))
    crowded = met.where("b IS NULL").selectExpr("a AS print").distinct()
    points = crowded.mapInArrow(_points, "point long, print long")
    least = points.groupBy("point").agg(F.min("print").alias("b"), F.collect_set("print").alias("all"))
    return met.where("b IS NOT NULL").unionByName(least.select(F.explode("all").alias("a"), "b").where("a <> b").distinct())


def _fingerprints(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            prints = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), prints.view(np.int64)], ["doc_id", "print"])

    return rows


def link_near_fingerprints(docs: DataFrame, words: int = 3, crowd: int = CROWD) -> DataFrame:
    """Connected groups of documents whose SimHash fingerprints differ in at most two bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of characters other than ASCII white space; see :func:`fingerprint`.  Empty and
    null texts have fingerprint 0 and link like any other.  Returns ``doc_id,
    fingerprint, component_id``: 16 hex digits, and the smallest id reachable by
    links.  Rows without an id are left out.  Rows that share an id stay apart,
    each with the group of its own text.

    Equal fingerprints stand as one, so a group of copies of any size costs no more
    than one document.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    printed = checkpointed(texts.mapInArrow(_fingerprints(words), "doc_id long, print long"))
    heads = stored(printed.groupBy("print").agg(F.min("doc_id").alias("head")))
    groups = connected_components(near_fingerprints(heads.select("print"), crowd)).selectExpr("node AS print", "component")
    grouped = heads.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("head").alias("component_id"))
    named = stored(grouped.join(least, "component").select("print", "component_id"))
    return printed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
