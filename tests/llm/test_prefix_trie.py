"""The trie of conversations against one built turn by turn from made-up conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tablefit.llm.prefix_trie import Parentheses, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, path string, shard long"  # two names that the operator uses inside


def by_hand(convs):
    """``convs`` maps an id to its (role, text) turns."""
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[: len(n)] == n] for n in nodes}
    own = {n: (len(ids) - 1) * len(n[-1][1].encode()) if n else 0 for n, ids in nodes.items()}

    def below(node):
        return [node] + [m for child in children[node] for m in below(child)]

    rows = []
    for node, ids in nodes.items():
        under = below(node)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        leaves = sum(not children[m] for m in under)
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves, sum(own[m] for m in under), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_closing_parentheses_are_found_across_blocks():
    draw = random.Random(3)
    for block in (2, 64):
        for _ in range(40):
            bits, depth, left = [], 0, draw.randint(1, 300)
            while left or depth:
                opens = left and (not depth or draw.random() < 0.6)
                bits.append(bool(opens))
                depth += 1 if opens else -1
                left -= bool(opens)
            stack, closes = [], {}
            for i, b in enumerate(bits):
                if b:
                    stack.append(i)
                else:
                    closes[stack.pop()] = i
            opened = np.flatnonzero(bits)
            assert Parentheses(np.array(bits), block).findclose(opened).tolist() == [closes[i] for i in opened]


@pytest.mark.parametrize("nodes", [200_000, 5])
def test_nodes_are_those_of_a_trie_built_by_hand(spark, nodes):
    # Made-up conversations: common beginnings, copies, prefixes of others, null roles and texts, a long one.
    draw = random.Random(6)
    say = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a", "bé", "", None, "ccc"]))
    convs = {c: [say() for _ in range(draw.randint(1, 5))] for c in range(1, 150)}
    convs |= {c: convs[7] for c in range(200, 260)} | {c: convs[9] + [say()] for c in range(300, 320)}
    convs |= {400: [("user", "x")] * 300, 401: [("user", "x")] * 301 + [("assistant", "y")]}
    rows = [(c, t if t else None, r, x, "p", 1) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", "p", 1)], TURNS).repartition(4)
    silent = spark.createDataFrame([(0,), (0,), (500,), (7,), (None,)], "conv_id long")
    got = sorted((tuple(r) for r in conversation_trie(turns, silent, nodes).collect()), key=repr)
    assert got == by_hand({c: [(r or "", x or "") for r, x in turns] for c, turns in convs.items()} | {0: [], 500: []})


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
