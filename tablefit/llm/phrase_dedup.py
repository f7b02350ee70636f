"""Remove passages that an earlier document already holds.

Recurring passages are confirmed first: runs of windows around shared anchors
are gathered by anchor, and windows found in more than one document become
patterns.  Each shard compiles its patterns into an Aho-Corasick automaton, with
the smallest document id that holds each, and streams every candidate text
through it to locate all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import numbers, small, whole_groups
from tablefit.llm.hashing import RangeHash, word_units
from tablefit.llm.recurring import CROWD, covered, recurring_spans, unpack_place

GRAM = 10
_ROWS = 4_000
_SURROGATES, _SURROGATES_END, _CHARACTERS = 0xD800, 0xE000, 0x110000


class _Alphabet(dict):
    """Gives each distinct word a character of its own, so that a passage is a short string."""

    def __missing__(self, word: bytes) -> str:
        code = len(self) + 1
        if code >= _SURROGATES:
            code += _SURROGATES_END - _SURROGATES
        if code >= _CHARACTERS:
            raise OverflowError("more distinct words in one automaton than characters")
        self[word] = chr(code)
        return self[word]


def _confirmed(parts: list[bytes], docs: np.ndarray, more: np.ndarray, length: int) -> dict[int, list[int]]:
    """For each candidate, its windows that more than one document holds."""
    units = word_units(b" ".join(parts))
    sizes = more + length
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(parts)), more + 1)
    start = np.arange(len(row)) - np.repeat(np.cumsum(more + 1) - (more + 1), more + 1)
    at = begins[row] + start
    hashes = RangeHash(units)(at, at + length)
    _, kind = np.unique(hashes, return_inverse=True)
    least, most = np.full(kind.max() + 1, np.iinfo(np.int64).max), np.full(kind.max() + 1, np.iinfo(np.int64).min)
    np.minimum.at(least, kind, docs[row])
    np.maximum.at(most, kind, docs[row])
    found: dict[int, list[int]] = {}
    for r, s in zip(*(x[least[kind] < most[kind]].tolist() for x in (row, start)), strict=True):
        found.setdefault(r, []).append(s)
    return found


def _located(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram", _ROWS):
            docs, parts = numbers(table, "doc_id"), table.column("part").to_pylist()
            first, more, _ = unpack_place(numbers(table, "place"))
            confirmed = _confirmed(parts, docs, more, length)
            alphabet, automaton = _Alphabet(), ahocorasick.Automaton()
            texts = {r: "".join(map(alphabet.__getitem__, parts[r].split())) for r in confirmed}
            for r in sorted(confirmed, key=docs.__getitem__):
                for s in confirmed[r]:
                    passage = texts[r][s : s + length]
                    if passage not in automaton:
                        automaton.add_word(passage, int(docs[r]))
            if not confirmed:
                continue
            automaton.make_automaton()
            found = [
                (int(docs[r]), int(first[r]) + end + 1 - length, int(first[r]) + end + 1)
                for r, text in texts.items()
                for end, earliest in automaton.iter(text)
                if earliest < docs[r]
            ]
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["doc_id", "first", "end"])

    return rows


def _without_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = text.split()
            kept = words
            if spans:
                kept = [w for w, gone in zip(words, covered(spans, len(words)).tolist(), strict=True) if not gone]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        if rows:
            n_words, n_removed, kept = zip(*rows, strict=True)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def remove_repeated_passages(docs: DataFrame, length: int = 50, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """Cut every word in a passage of ``length`` words that a smaller ``doc_id`` also holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than ASCII white space, compared as they are.
    Passages are judged on the input texts and never cross documents; repeats
    inside one document stay.  Returns ``doc_id, n_words, n_removed, kept``, one
    row per document, the kept words (UTF-8) joined by one space.  A null text
    has no words; rows without an id are left out; ids must be unique.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    spans = recurring_spans(texts, length, gram, True, True, _located(length), crowd)
    return texts.join(spans.hint("merge"), "doc_id", "left").mapInArrow(_without_words, "doc_id long, n_words long, n_removed long, kept binary")
