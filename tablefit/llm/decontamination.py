"""Find benchmark items inside documents, up to a few character edits.

An item with an error budget of ``k`` edits is cut into ``k + 1`` pieces; a copy
with at most ``k`` edits still holds one piece unchanged.  Exact piece hits
therefore find every candidate place, and Myers' bit-parallel algorithm measures
the edit distance there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERRORS = 0.05
BLOCK_CHARS = 4_000_000
_WORD = re.compile(r"\w+")


def plain(text: str) -> str:
    """Lower-case words joined by one space, without punctuation."""
    return " ".join(_WORD.findall(text.lower()))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some substring of ``text``, and where that ends.

    One bit per pattern character holds the differences of a column of the
    dynamic-programming table, so each text character costs a few operations.
    """
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    size = len(pattern)
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, score = every, 0, size
    best, end = size, 0
    for j, c in enumerate(text, 1):
        equal = at.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(diagonal | rise)), rise & diagonal
        if score < best:
            best, end = score, j
    return best, end


def _pieces(text: str, errors: float) -> tuple[int, list[tuple[int, str]]]:
    budget = int(len(text) * errors)
    cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return budget, [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _matches(items: list[tuple[int, str]], errors: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, hits = ahocorasick.Automaton(), {}
        budgets = []
        for i, (_, text) in enumerate(items):
            budget, pieces = _pieces(text, errors)
            budgets.append(budget)
            for offset, piece in pieces:
                hits.setdefault(piece, []).append((i, offset))
        for piece, places in hits.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = plain(text)
                best: dict[int, tuple[int, int]] = {}
                tried: dict[int, int] = {}
                for end, (size, places) in automaton.iter(text):
                    for i, offset in places:
                        item, budget = items[i][1], budgets[i]
                        start = end + 1 - size - offset
                        if best.get(i, (1,))[0] == 0 or tried.get(i) == start:
                            continue
                        tried[i] = start
                        low = max(0, start - budget)
                        edits, stop = best_match(item, text[low : start + len(item) + budget])
                        if edits <= budget and edits < best.get(i, (budget + 1,))[0]:
                            best[i] = edits, low + stop
                found += [(doc, items[i][0], edits, stop) for i, (edits, stop) in best.items()]
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["doc_id", "item_id", "edits", "match_end"])

    return rows


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Texts are compared as lower-case words
    without punctuation.  An item counts as held if some passage differs from it
    in at most ``errors`` of its characters.  Returns ``doc_id, item_id, edits,
    match_end``, the fewest edits and where in the compared text that passage
    ends.  Null or empty texts and rows without an id match nothing; equal rows
    of ``benchmark`` count once.

    The benchmark is a set of queries: it is passed to the tasks in blocks of
    about ``block_chars`` characters, and each block meets every document.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    schema = "doc_id long, item_id long, edits long, match_end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ready = sorted((i, p) for i, p in {(r["item_id"], plain(r["text"])) for r in part} if p)
        if ready:
            found = found.unionByName(texts.mapInArrow(_matches(ready, errors), schema))
    return found.groupBy("doc_id", "item_id").agg(F.min_by(F.struct("edits", "match_end"), "edits").alias("m")).select("doc_id", "item_id", "m.*")
