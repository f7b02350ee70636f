"""Conversation repair against exhaustive search on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from tablefit.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, place long, ways string"  # two names that the operator uses inside


def cheapest(turns):
    """Cost and letters of the best edits by trying all; ``turns`` has (initial, truncated, must go)."""

    @lru_cache(None)
    def rest(at, roles):
        found = []
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((0, ""))
        else:
            initial, truncated, gone = turns[at]
            edits = [("D", 3, "")]
            if not gone:
                edits += [("K", truncated, initial), ("R", 2 + truncated, "u"), ("R", 2 + truncated, "a")]
            for letter, cost, role in edits:
                found += [(cost + c, letter + e) for c, e in rest(at + 1, roles + role)] if fits(roles + role) else []
        for role in "ua":
            if fits(roles + role) and len(roles) < len(turns) + 3:
                found += [(2 + c, "I" + e) for c, e in rest(at, roles + role)]
        return [min(found)] if found else []

    def fits(roles):
        return re.fullmatch("(s?(ua)*u?)?", roles)

    return rest(0, "")[0]


def report(turns):
    """The whole report of one conversation, its turns in order."""
    seen, flags, faults = set(), [], []
    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        flags.append((role[:1], int(fault == "truncated"), fault in ("blank", "duplicate")))
    cost, audit = cheapest(tuple(flags))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
    left, at, kept = iter(turns), "", []
    for letter in audit:
        turn = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            at = turn[1] if letter == "K" else "assistant" if at[:1] == "u" else "user"
            kept.append(f"{at}:{turn[2]}")
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


@pytest.fixture(scope="module")
def made():
    """Made-up conversations: sound, scrambled, with null roles, texts and numbers, repeats and one long one."""
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why", "and then", "", " \t", "Fine. ", "é"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool"]
    convs = {c: [(t, draw.choice(roles), f"{draw.choice(texts)}") for t in range(draw.randint(1, 7))] for c in range(60)}
    convs[60] = [(t, ("user", "assistant")[t % 2], f"{t}.") for t in range(4)]
    convs[61] = [(5, "user", "Hello.")] * 6
    convs[62] = [(t // 2, draw.choice(roles), f"{draw.choice(texts)} {t % 5}") for t in range(40)]
    rows = [(c, t, r, x) for c, turns in convs.items() for t, r, x in turns]
    rows += [(63, None, "user", "Hello."), (63, None, None, None), (64, None, None, "x"), (64, 9, "assistant", None), (None, 1, "user", "no id")]
    return rows


@pytest.mark.parametrize("segment", [500, 3])
def test_repairs_are_the_cheapest_of_all(spark, made, segment):
    repaired = turn_repair.repair_turns(spark.createDataFrame([(*r, 7, "x") for r in made], TURNS).repartition(5), segment)
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_reports(repaired).collect()}
    convs = {}
    for c, t, r, x in made:
        if c is not None:
            convs.setdefault(c, []).append((t, " " if r is None else r, " " if x is None else x))
    order = lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2][:40], hashlib.md5(turn[2].encode()).hexdigest())
    assert got == {c: report(sorted(turns, key=order)) for c, turns in convs.items()}


def test_search_from_both_ends_finds_the_first_of_equal_repairs():
    draw = random.Random(8)
    for _ in range(600):
        letters = "".join(draw.choice("suaoSUAOx") for _ in range(draw.randint(0, 8)))
        flags = tuple((c.lower(), int(c.isupper()), c == "x") for c in letters)
        assert turn_repair.cheapest_edits(letters) == cheapest(flags)


def test_no_turns_give_no_edits(spark):
    repaired = turn_repair.repair_turns(spark.createDataFrame([], TURNS))
    assert repaired.count() == 0 and turn_repair.repair_reports(repaired).count() == 0
