"""Remove byte strings that occur more than once in a corpus.

Candidates are runs of windows around a shared anchor (see ``recurring``).  The
text after each anchor is a suffix, the text before it a reversed prefix; both
are put in suffix-array order by deep-shallow sorting.  Neighbours' common
prefixes then tell, for every window around an anchor, whether another
occurrence agrees with it on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import numbers, runs, small, whole_groups
from tablefit.llm.recurring import CROWD, covered, recurring_spans, unpack_place

GRAM = 32
SHALLOW_WORDS = 4  # eight-byte characters that the shallow sort looks at
_ROWS = 30_000


class _Branch:
    """An inner node of a blind trie: only the depth at which its children differ."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def _common(a: bytes, b: bytes) -> int:
    different = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (different.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The sorted order of equally long strings, through a blind trie.

    A string walks down by its branching bytes alone to some leaf; comparing it
    with that leaf once gives the depth at which it joins the trie.
    """
    root: _Branch | list[int] = [0]
    for i, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, _Branch):
            node = node.children.get(s[node.depth]) or next(iter(node.children.values()))
        leaf = strings[node[0]]
        depth = _common(s, leaf)
        if depth == len(s):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth < depth:
            parent, node = node, node.children[s[node.depth]]
        if isinstance(node, _Branch) and node.depth == depth:
            node.children[s[depth]] = [i]
            continue
        branch = _Branch(depth, {leaf[depth]: node, s[depth]: [i]})
        if parent is None:
            root = branch
        else:
            parent.children[s[parent.depth]] = branch
    order: list[int] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [node.children[b] for b in sorted(node.children, reverse=True)]
        else:
            order += node
    return order


def deep_shallow_sort(groups: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within their groups; return the order and the common prefixes.

    ``groups`` is ascending and ``suffixes`` a matrix of bytes.  A multikey sort
    refines groups by one eight-byte character at a time, touching only suffixes
    that are still tied; at the shallow depth blind tries order what is left.
    The common prefix of each suffix with the one before it is -1 across groups.
    """
    n, width = suffixes.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = suffixes
    words = padded.view(">u8")
    order, tied_by = np.arange(n), groups.astype(np.int64)
    for k in range(min(SHALLOW_WORDS, words.shape[1])):
        starts, ends = runs(tied_by)
        tied = np.flatnonzero(np.repeat(ends - starts > 1, ends - starts))
        if not len(tied):
            break
        keys = words[order[tied], k].astype(np.uint64)
        by = np.lexsort((keys, tied_by[tied]))
        order[tied] = order[tied[by]]
        differs = np.ones(n, bool)
        differs[1:] = tied_by[1:] != tied_by[:-1]
        inner = np.flatnonzero((tied[1:] == tied[:-1] + 1) & (keys[by][1:] != keys[by][:-1])) + 1
        differs[tied[inner]] = True
        tied_by = np.cumsum(differs)
    starts, ends = runs(tied_by)
    for a, b in zip(*(x[ends - starts > 1].tolist() for x in (starts, ends)), strict=True):
        same = order[a:b]
        order[a:b] = same[blind_trie_order([padded[i].tobytes() for i in same])]
    common = np.full(n, -1, np.int64)
    if n > 1:
        unlike = padded[order[1:]] != padded[order[:-1]]
        depth = np.where(unlike.any(axis=1), unlike.argmax(axis=1), padded.shape[1])
        common[1:] = np.where(groups[order[1:]] == groups[order[:-1]], depth, -1)
    return order, common


def _matrix(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p[:width].ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)


def _recurring_windows(length: int, gram: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram", _ROWS):
            first, more, offset = unpack_place(numbers(table, "place"))
            starts, ends = runs(numbers(table, "gram"))
            groups = np.repeat(np.arange(len(starts)), ends - starts)
            parts, width = table.column("part").to_pylist(), length - gram
            after = _matrix([p[o + gram :] for p, o in zip(parts, offset.tolist(), strict=True)], width)
            before = _matrix([p[:o][::-1] for p, o in zip(parts, offset.tolist(), strict=True)], width)
            (after_order, after_common), (before_order, before_common) = deep_shallow_sort(groups, after), deep_shallow_sort(groups, before)
            n = len(parts)
            recurs = np.zeros((n, width + 2), np.int8)  # by bytes before the gram, one column later
            same_after, same_before = np.empty(n, np.int64), np.empty(n, np.int64)
            for left in range(width + 1):
                own = np.flatnonzero((offset - more <= left) & (left <= offset))
                if len(own) < 2:
                    continue
                same_after[after_order] = np.cumsum(after_common < width - left)
                same_before[before_order] = np.cumsum(before_common < left)
                pair = same_after[own] * (n + 1) + same_before[own]
                by = np.argsort(pair, kind="stable")
                equal = pair[by[1:]] == pair[by[:-1]]
                recurs[own[by[1:][equal]], left + 1] = 1
                recurs[own[by[:-1][equal]], left + 1] = 1
            steps = np.diff(recurs, axis=1, append=0)
            row, low = np.nonzero(steps == 1)
            high = np.nonzero(steps == -1)[1]
            anchor = (first + offset)[row]
            # Column c holds windows that start c - 1 bytes before the gram.
            yield pa.record_batch(
                [numbers(table, "doc_id")[row], anchor - (high - 1), anchor - low + length], ["doc_id", "first", "end"]
            )

    return rows


def _with_split_characters(gone: np.ndarray, text: bytes) -> np.ndarray:
    """The cut bytes and the other bytes of UTF-8 characters that lose some."""
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    begins[0] = True
    starts = np.flatnonzero(begins)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(starts, append=len(text)))


def _without_spans(whole_characters: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                gone = covered(spans, len(text))
                if spans and whole_characters:
                    gone = _with_split_characters(gone, text)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((len(text), len(text) - len(kept), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), kept))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)] if rows else []
            if rows:
                yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, gram: int = GRAM, crowd: int = CROWD, whole_characters: bool = False
) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string occurring elsewhere too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Occurrences
    may overlap and may lie in the same document, never across two; all of them
    go, judged on the input texts.  Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept``, one row per document; ``kept`` is binary, since a cut may
    split a character.  With ``whole_characters`` the rest of a split character
    goes too, so that ``kept`` stays valid text.  A null text counts as empty; rows without an id are left
    out; ids must be unique.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    spans = recurring_spans(texts, length, gram, False, False, _recurring_windows(length, gram), crowd)
    return texts.join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        _without_spans(whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
