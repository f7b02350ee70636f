"""Repair the order of turns in conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Every way of editing a conversation into that form is
a path through a lattice of (turns read, role expected next).  Dijkstra's search
runs over it from both ends at once; the two searches meet in the middle, go on
until no other path of the same cost can be open, and the path whose edits come
first in the alphabet wins.

Conversations may be of any length.  All turns are sorted into slices and cut into
segments of a bounded size, whose paths are searched apart for every role that may
be expected at either end.  Only the costs of those few paths are then chained
along each conversation that was cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import small
from tablefit.llm.stored import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # on top, for a truncated turn that stays
SEGMENT = 500  # turns
SEGMENT_CHARS = 4_000_000

# What may follow: nothing read yet, a system turn, a user turn, an assistant turn.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_END = 4  # the end of the conversation, as an exit
_STATES = range(4)
_ROLES = {2: "user", 3: "assistant"}


def _steps(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that read a turn: edit, cost and what was read last afterwards.

    ``turn`` is the role's initial, in capitals if the text is truncated, or ``x``
    for a turn that has to go.
    """
    steps = [(DELETE, COSTS[DELETE], state)]
    if turn != "x":
        extra = TRUNCATED * turn.isupper()
        if turn.lower() in _AFTER[state]:
            steps.append((KEEP, COSTS[KEEP] + extra, _AFTER[state][turn.lower()]))
        steps.append((REROLE, COSTS[REROLE] + extra, max(_AFTER[state].values())))
    return steps


_FORWARD = {(turn, state): _steps(turn, state) for turn in "suaoSUAOx" for state in _STATES}
_BACKWARD = {
    (turn, after): [(edit, cost, state) for state in _STATES for edit, cost, to in _FORWARD[turn, state] if to == after]
    for turn in "suaoSUAOx"
    for after in _STATES
}
_INSERTS = [(state, max(_AFTER[state].values())) for state in _STATES]


@lru_cache(50_000)
def cheapest_edits(turns: str, entry: int = 0, leave: int = _END) -> tuple[int, str] | None:
    """Least cost and, among the edits of that cost, those first in the alphabet.

    ``turns`` has one letter per turn as in :func:`_steps`.  ``entry`` and ``leave``
    say what was read last before and after; nothing is inserted behind the last
    turn unless the conversation ends there.
    """
    n = len(turns)
    closing = leave == _END
    heaps = [[(0, 0, "", entry)], [(0, -n, "", s) for s in (_COMPLETE if closing else (leave,))]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] < heaps[0][0][0]
        # At equal cost the order by turns read settles a place only after all that lead to it.
        cost, at, edits, state = heappop(heaps[back])
        at = abs(at)
        if (at, state) in settled[back]:
            continue
        settled[back][at, state] = cost, edits
        if (at, state) in settled[not back]:
            other = settled[not back][at, state]
            found = cost + other[0], other[1] + edits if back else edits + other[1]
            best = min(best or found, found)
        if back:
            moves = [(at - 1, *step) for step in _BACKWARD[turns[at - 1], state]] if at else []
            inserts = [(at, INSERT, COSTS[INSERT], s) for s, to in _INSERTS if to == state]
        else:
            moves = [(at + 1, *step) for step in _FORWARD[turns[at], state]] if at < n else []
            inserts = [(at, INSERT, COSTS[INSERT], _INSERTS[state][1])]
        for to, edit, price, then in moves + (inserts if at < n or closing else []):
            longer = edit + edits if back else edits + edit
            if (to, then) in settled[not back]:
                other = settled[not back][to, then]
                found = cost + price + other[0], other[1] + longer if back else longer + other[1]
                best = min(best or found, found)
            if (to, then) not in settled[back]:
                heappush(heaps[back], (cost + price, -to if back else to, longer, then))
    return best


def _ways(turns: str, opens: bool, closes: bool, may_close: bool) -> list[dict]:
    """Cheapest edits from each possible entry to each possible exit.

    ``place`` orders the ways from one entry by their edits: no way's edits begin with
    another's, so that order holds whatever follows.
    """
    leaves = [_END] if closes else [*_STATES, _END] if may_close else _STATES
    ways = []
    for entry in [0] if opens else _STATES:
        found = [(way[1], way[0], leave) for leave in leaves if (way := cheapest_edits(turns, entry, leave))]
        ways += [{"entry": entry, "leave": x, "cost": c, "place": i, "edits": e} for i, (e, c, x) in enumerate(sorted(found))]
    return ways


_TURNS = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]))
_WAYS = pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("place", pa.int32()), ("edits", pa.string())]))
_TURNS_SQL = "turns array<struct<turn: long, role: string, text: string, fault: string>>"
_WAYS_SQL = "ways array<struct<entry: int, leave: int, cost: long, place: int, edits: string>>"


def _letter(row: dict) -> str:
    initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "o"
    return {None: initial, "truncated": initial.upper()}.get(row["fault"], "x")


def _segments(length: int):
    """Cut each conversation of a sorted slice into segments and search their paths."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_, piece = TaskContext.get().partitionId(), 0
        conv, held, chars = None, [], 0
        opens = False  # whether the conversation began in this slice, and in this segment

        def cut(closes: bool, may_close: bool) -> pa.RecordBatch:
            ways = _ways("".join(map(_letter, held)), opens, closes, may_close)
            columns = [pa.array([conv], pa.int64()), pa.array([slice_], pa.int64()), pa.array([piece], pa.int64())]
            return pa.record_batch([*columns, pa.array([held], _TURNS), pa.array([ways], _WAYS)], ["conv_id", "slice", "piece", "turns", "ways"])

        for batch in small(batches):
            done = []
            for row in batch.to_pylist():
                new = row.pop("conv_id")
                if held and (new != conv or len(held) >= length or chars >= SEGMENT_CHARS):
                    done.append(cut(new != conv, False))
                    piece, opens, held, chars = piece + 1, new != conv, [], 0
                conv = new
                held.append(row)
                chars += len(row["text"])
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if held:
            yield cut(False, True)

    return rows


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way to take through each segment of the conversations that were cut."""
    conv, chain = None, []

    def solved() -> pa.RecordBatch:
        ahead, choices = {_END: 0}, []
        for _, _, ways in reversed(chain):
            best = {}
            for way in ways:
                if way["leave"] in ahead:
                    total = way["cost"] + ahead[way["leave"]], way["place"], way["leave"]
                    best[way["entry"]] = min(best.get(way["entry"], total), total)
            choices.append(best)
            ahead = {entry: total for entry, (total, _, _) in best.items()}
        state, taken = 0, []
        for (slice_, piece, _), best in zip(chain, reversed(choices), strict=True):
            taken.append((slice_, piece, state, best[state][2]))
            state = best[state][2]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*taken, strict=True)], ["slice", "piece", "entry", "leave"])

    for batch in batches:
        for row in batch.to_pylist():
            if chain and row["conv_id"] != conv:
                yield solved()
                chain = []
            conv = row["conv_id"]
            chain.append((row["slice"], row["piece"], row["ways"]))
    if chain:
        yield solved()


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, in order."""
    names = ["conv_id", "place", "edit", "turn", "role", "text", "fault", "repaired_role"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
    for batch in small(batches, 100):
        out = []
        for row in batch.to_pylist():
            turns, state = iter(row["turns"]), row["entry"]
            for step, edit in enumerate(row["edits"]):
                turn = {"turn": None, "role": None, "text": "", "fault": None} if edit == INSERT else next(turns)
                role = None
                if edit == KEEP:
                    role, state = turn["role"], _AFTER[state][turn["role"][:1]]
                elif edit != DELETE:
                    state = max(_AFTER[state].values())
                    role = _ROLES[state]
                out.append((row["conv_id"], (row["slice"] << 40) + (row["piece"] << 20) + step, edit, *turn.values(), role))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)


def repair_turns(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The cheapest edits that leave each conversation as ``(system? (user assistant)+)?``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, null first, then by role, the text's first 40
    characters and its digest; a null role or text counts as one space.  A role is known by its first letter.  A turn's fault
    is the first of: ``blank`` (nothing but ASCII white space), ``duplicate`` (role and
    text occur earlier in the conversation), ``truncated`` (does not end in ``.``,
    ``!`` or ``?``).  Blank and duplicate turns are deleted.

    Edits are K (keep, cost 0), R (make it a user or assistant turn, 2), D (delete, 3)
    and I (insert an empty user or assistant turn, 2); a truncated turn that stays costs
    1 more.  Among the cheapest edits those first in the alphabet are taken.

    Returns one row per edit: ``conv_id``, ``place`` (ascending within a conversation),
    ``edit``, ``turn``, ``role``, ``text`` and ``fault`` of the turn it reads (null, but
    the text empty, for an insertion), and ``repaired_role``, null for a deleted turn.
    Rows without a conversation id are left out.
    """
    blank_null = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    placed = stored(
        turns.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank_null("role"), blank_null("text"), F.monotonically_increasing_id().alias("copy")
        )
    )
    said = ["conv_id", "role", "content"]
    digested = placed.withColumn("content", F.md5("text"))
    again = digested.groupBy(said).agg(F.min(F.struct("turn", "copy")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.col("first").isNotNull() & (F.struct("turn", "copy") != F.col("first")), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    judged = digested.join(stored(again), said, "left").withColumn("fault", fault)
    # The copy's number spreads a turn that occurs very often over slices.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 40), "content", "copy"]
    sliced = judged.repartitionByRange(*order).sortWithinPartitions(*order)
    cut = stored(
        sliced.select("conv_id", "turn", "role", "text", "fault").mapInArrow(
            _segments(segment), f"conv_id long, slice long, piece long, {_TURNS_SQL}, {_WAYS_SQL}"
        )
    )
    costs = F.transform("ways", lambda w: w.dropFields("edits")).alias("ways")
    chains = cut.where("size(ways) > 1").select("conv_id", "slice", "piece", costs)
    taken = stored(
        chains.repartition("conv_id").sortWithinPartitions("conv_id", "slice", "piece").mapInArrow(_chained, "slice long, piece long, entry long, leave long")
    )
    way = F.filter("ways", lambda w: F.col("entry").isNull() | ((w.entry == F.col("entry")) & (w.leave == F.col("leave"))))[0]
    chosen = cut.join(taken, ["slice", "piece"], "left").withColumn("way", way)
    return chosen.select("conv_id", "slice", "piece", "turns", "way.entry", "way.edits").mapInArrow(
        _edited,
        "conv_id long, place long, edit string, turn long, role string, text string, fault string, repaired_role string",
    )


class _Report:
    """What one conversation's edits add up to, gathered edit by edit."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.distinct, self.first, self.last = conv_id, 0, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.edits, self.before, self.digest = 0, 0, [], "", None

    def add(self, edit: str, turn: int | None, role: str | None, text: str, fault: str | None, repaired_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.distinct += turn != self.last
                self.last = turn
            if fault:
                self.faults[fault] += 1
            if self.turns and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before, self.turns = role[:1], self.turns + 1
        if repaired_role is not None:
            line = f"{repaired_role}:{text}".encode()
            if self.digest is None:
                self.digest = hashlib.sha256(line)
            else:
                self.digest.update(b"\n" + line)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), (self.digest or hashlib.sha256()).hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [*[pa.int64()] * 7, *[pa.string()] * 2]
    report = None
    for batch in small(batches):
        done = []
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report is None or conv != report.conv_id:
                done += [report.row()] if report else []
                report = _Report(conv)
            report.add(*edit)
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], names)
    if report:
        yield pa.record_batch([pa.array([c], t) for c, t in zip(report.row(), kinds, strict=True)], names)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbouring turns whose
    roles must not follow each other, all before the repair.  ``cost`` and ``audit`` are
    the edits' sum and letters, ``repaired_sha256`` is the digest of the ``role:text``
    lines that are left.  A digest needs a conversation's turns in order, so they pass
    through one task, which holds no more than one letter of each.
    """
    edits = repaired.select("conv_id", "edit", "turn", "role", "text", "fault", "repaired_role", "place")
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    return ordered.mapInArrow(
        _reports,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
