"""SimHash grouping against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablefit.llm import simhash

DOCS = "doc_id long, text string, print long, component string"  # two names that the operator uses inside


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, ids):
    """Smallest id reachable from each fingerprint over links of two bits."""
    left, found = dict.fromkeys(prints), {}
    for start in sorted(prints, key=lambda p: ids[p]):
        queue = [start] if start in left else []
        left.pop(start, None)
        while queue:
            at = queue.pop()
            found[at] = ids[start]
            near = [p for p in left if (p ^ at).bit_count() <= 2]
            for p in near:
                del left[p]
            queue += near
    return found


def test_every_word_lies_within_three_bits_of_one_codeword():
    table, beyond = simhash._nearby_codewords()
    assert ((beyond == 0).sum(axis=1) == 1).all()
    words = np.random.default_rng(1).integers(0, 1 << 23, 1000)
    near = words[:, None] ^ table[simhash._remainder(words)]
    assert (simhash._remainder(near.ravel()).reshape(near.shape)[beyond[simhash._remainder(words)] <= 2] == 0).all()


def test_near_fingerprints_meet_at_the_home_of_either():
    draw = np.random.default_rng(2)
    one = draw.integers(-(1 << 63), 1 << 63, 500)
    other = one ^ (1 << draw.integers(0, 63, 500)) ^ (1 << draw.integers(0, 63, 500))
    for a, b in zip(one, other, strict=True):
        visited = [set(simhash.anchors(np.array([p]))[1].tolist()) for p in (a, b)]
        assert visited[0] & visited[1]


@pytest.mark.parametrize("crowd", [2_000, 3])
def test_groups_of_near_texts_are_those_of_brute_force(spark, crowd):
    # Made-up texts: near copies of three of them, exact copies, short, empty and null ones.
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 6)))
    bases = [[word() for _ in range(400)] for _ in range(3)]
    texts = [None, "", " \t", "One", "one", "two words", "a b c", *(" ".join(b) for b in bases), "ab " * 70_000]
    for _ in range(150):
        near = list(draw.choice(bases))
        for _ in range(draw.randint(0, 4)):
            near[draw.randrange(len(near))] = word()
        texts.append(" ".join(near).title() if draw.random() < 0.2 else " ".join(near))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (3, "One", 1, "x")], DOCS).repartition(3)
    got = simhash.link_near_fingerprints(docs, crowd=crowd).collect()
    prints = [by_hand(t) for t in texts]
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(p, i)
    group = groups(list(first), first)
    assert sorted(tuple(r) for r in got) == sorted([(i, f"{p:016x}", group[p]) for i, p in enumerate(prints)] + [(3, f"{prints[3]:016x}", group[prints[3]])])
    assert len(set(group.values())) < len(first)


@pytest.mark.parametrize("crowd", [2_000, 50])
def test_links_of_crowded_fingerprints(spark, crowd):
    # Made-up fingerprints: a dense cloud around two points, and some far from any other.
    draw = np.random.default_rng(5)
    centre = draw.integers(-(1 << 63), 1 << 63, 2)
    flips = (1 << draw.integers(0, 12, (900, 4))).astype(np.int64)
    cloud = centre[np.arange(900) % 2] ^ np.bitwise_xor.reduce(flips, axis=1)
    prints = np.unique(np.append(cloud, draw.integers(-(1 << 63), 1 << 63, 50))).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long").repartition(4), crowd).collect()
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() > 0 for r in links)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for r in links:
        a, b = sorted((find(r["a"]), find(r["b"])))
        root[b] = a
    plain = groups([p & (1 << 64) - 1 for p in prints], {p & (1 << 64) - 1: p for p in prints})
    assert {p: find(p) for p in prints} == {p: plain[p & (1 << 64) - 1] for p in prints}


def test_an_empty_table_has_no_groups(spark):
    assert simhash.link_near_fingerprints(spark.createDataFrame([], DOCS)).count() == 0
