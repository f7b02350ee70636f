"""Find which windows of a corpus's texts recur, without comparing all windows.

A text is a sequence of units, bytes or words.  Each window of ``length`` units
selects one anchor: its short gram with the smallest hash.  Equal windows select
equal anchors, and neighbouring windows mostly share theirs, so a text has few
anchors, each standing for the run of windows that selected it.

* A run whose whole content occurs more than once is settled by counting.
* A run that shares its gram with other contents is *open*: some of its windows
  may recur.  Open runs are gathered by gram, and a dedupe operator compares them.
* A gram with more than ``crowd`` runs could overwhelm one task.  Its open runs
  are broken into single windows, which counting settles however many there are.

One shuffle by gram brings together what must be counted.  Only the few grams that a
sample finds in a large share of all runs are dealt in more parts.  Texts are joined
with their runs by sorting at every size, so small corpora show what large ones cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.batches import small
from tablefit.llm.hashing import RangeHash, byte_units, word_units
from tablefit.llm.stored import stored

_SEGMENT = 1 << 19
_PLACE_BITS = 20
CROWD = 20_000
_SAMPLE = 64  # one document in so many shows which grams are frequent
_SHARE, _SEEN = 1e-4, 8  # of the sample's runs, and runs at least

ANCHORS = "doc_id long, gram long, content long, place long"
OPEN = "gram long, doc_id long, place long, part binary"


def pack_place(first: np.ndarray, windows: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """First window start, number of further windows and the gram's offset, in one number."""
    return (first.astype(np.int64) << 24) | (windows.astype(np.int64) << 12) | offset.astype(np.int64)


def unpack_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``pack_place`` packed."""
    return place >> 24, (place >> 12) & 0xFFF, place & 0xFFF


def anchors(units: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, content hash and place of every run of windows in one text."""
    found = []
    for start in range(0, max(0, len(units) - length + 1), _SEGMENT):
        part = units[start : start + _SEGMENT + length - 1]
        hashes = RangeHash(part)
        keys = hashes.grams(gram) >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)
        keys |= np.arange(len(keys), dtype=np.uint64)
        width, span = length - gram + 1, 1
        least = keys
        while span * 2 <= width:
            least = np.minimum(least[: len(least) - span], least[span:])
            span *= 2
        least = np.minimum(least[: len(part) - length + 1], least[width - span :][: len(part) - length + 1])
        at = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
        last = np.append(first[1:], len(at)) - 1
        at = at[first]
        found.append((hashes(at, at + gram), hashes(first, last + length), pack_place(first + start, last - first, at - first)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _anchor_rows(split: Callable, length: int, gram: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [anchors(split(t), length, gram) for t in batch.column("text").to_pylist()]
            if not found:
                continue
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x[0]) for x in found])
            grams, contents, places = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch([ids, grams.view(np.int64), contents.view(np.int64), places], ["doc_id", "gram", "content", "place"])

    return rows


def _classified(rows: DataFrame) -> DataFrame:
    """Copies and first place of each content, and whether its gram has other contents.

    Counts are combined in every task before they are shuffled, then joined to
    the rows, so a gram that holds a third of all rows is spread over tasks.
    Rows whose gram occurs once are left out.
    """
    grams = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("crowded"), (F.min("content") != F.max("content")).alias("varied"))
    shared = stored(rows.join(stored(grams.where("crowded > 1")), "gram"))
    contents = shared.groupBy("gram", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("earliest")
    )
    return shared.join(stored(contents), ["gram", "content"])


def _frequent(docs: DataFrame, anchor_rows: Callable) -> DataFrame:
    """Grams with a ten-thousandth or more of a sample's runs, hence ten thousand at most."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE)) == 0).mapInArrow(anchor_rows, ANCHORS)
    counts = stored(sample.groupBy("gram").count())
    runs = counts.agg(F.sum("count")).first()[0] or 0
    return stored(counts.where(F.col("count") >= max(_SEEN, _SHARE * runs)).select("gram", F.lit(True).alias("frequent")))


def _kept(docs: DataFrame, anchor_rows: Callable, later_only: bool, crowd: int) -> DataFrame:
    """The runs that are settled or open, each with its gram and place.

    A content's first run stands for it; with ``later_only``, all runs of its first
    document do.  The others are settled.  The runs of a frequent gram are dealt by
    content and document, so that each part settles all but its own first ones, and only
    these meet by content.
    """
    stands = F.col("doc_id") == F.col("first.doc_id")
    if not later_only:
        stands &= F.col("place") == F.col("first.place")
    recurs = F.col("first.doc_id") < F.col("doc_id") if later_only else F.col("copies") > 1
    part = F.xxhash64("gram", "content", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE)))
    rows = docs.mapInArrow(anchor_rows, ANCHORS).join(F.broadcast(_frequent(docs, anchor_rows)), "gram", "left")
    dealt = rows.withColumn("key", F.when(F.col("frequent"), part).otherwise(F.col("gram")))
    by_key, by_content = Window.partitionBy("key"), Window.partitionBy("key", "content")
    counted = (
        dealt.withColumn("runs", F.count(F.lit(1)).over(by_key))
        .withColumn("varied", F.min("content").over(by_key) != F.max("content").over(by_key))
        .where("frequent OR runs > 1")
        .withColumn("copies", F.count(F.lit(1)).over(by_content))
        .withColumn("first", F.min(F.struct("doc_id", "place")).over(by_content))
    )
    wanted = ["doc_id", "gram", "place", "settled", "open", "crowded"]
    judged = counted.withColumns({"settled": recurs, "open": F.col("varied") & stands, "crowded": F.col("runs") > crowd, "stands": stands})
    passed = stored(judged.select(*wanted, "stands", "content", "copies", "frequent").where("frequent OR settled OR open"))
    gram, content = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    met = (
        passed.where("frequent AND stands")
        .withColumn("copies", F.sum("copies").over(content))
        .withColumn("first", F.min(F.struct("doc_id", "place")).over(content))
        .withColumns({"settled": recurs, "stands": stands})
    )
    met = stored(met.drop("first"))
    heads = met.where("stands").withColumns(
        {"open": F.min("content").over(gram) != F.max("content").over(gram), "crowded": F.count(F.lit(1)).over(gram) > crowd}
    )
    parts = [
        passed.where("frequent IS NULL"),
        passed.where("frequent AND NOT stands").withColumns({"settled": F.lit(True), "open": F.lit(False)}),
        met.where("NOT stands").withColumn("open", F.lit(False)),
        heads.where("settled OR open"),
    ]
    return stored(reduce(DataFrame.unionByName, [p.select(*wanted) for p in parts]))


def _single_windows(units: Callable, length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places")), strict=True):
                first, more, _ = unpack_place(np.array([p["place"] for p in places], np.int64))
                part = units(text)
                hashes = RangeHash(part)
                starts = np.concatenate([np.arange(a, a + n + 1) for a, n in zip(first, more, strict=True)])
                reverse = RangeHash(part[::-1])(len(part) - starts - length, len(part) - starts)
                zero = np.zeros_like(starts)
                yield pa.record_batch(
                    [np.full(len(starts), doc), hashes(starts, starts + length).view(np.int64), reverse.view(np.int64), pack_place(starts, zero, zero)],
                    ["doc_id", "gram", "content", "place"],
                )

    return rows


def _parts(cut: Callable, length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places")), strict=True):
                packed = np.array([p["place"] for p in places], np.int64)
                first, more, _ = unpack_place(packed)
                parts = cut(text, first.tolist(), (first + more + length).tolist())
                yield pa.record_batch(
                    [np.array([p["gram"] for p in places], np.int64), np.full(len(packed), doc), packed, pa.array(parts, pa.binary())],
                    ["gram", "doc_id", "place", "part"],
                )

    return rows


def cut_bytes(text: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    """The given byte ranges of a text."""
    return [text[a:b] for a, b in zip(starts, ends, strict=True)]


def cut_words(text: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    """The given word ranges of a text, words joined by one space."""
    words = text.split()
    return [b" ".join(words[a:b]) for a, b in zip(starts, ends, strict=True)]


def recurring_spans(
    docs: DataFrame,
    length: int,
    gram: int,
    by_word: bool,
    later_only: bool,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    crowd: int = CROWD,
) -> DataFrame:
    """Recurring spans of each document: ``doc_id``, ``spans`` (first unit, end).

    ``docs`` has ``doc_id`` (not null) and ``text`` (binary, not null).  With
    ``later_only`` a window counts in a document only if it also occurs in one
    with a smaller id.  ``compare`` gets the open runs (schema ``OPEN``), sorted
    by gram, and yields rows ``doc_id, first, end`` under the same rule.
    """
    units, cut = (word_units, cut_words) if by_word else (byte_units, cut_bytes)
    settled = "earliest < doc_id" if later_only else "copies > 1"
    kept = _kept(docs, _anchor_rows(units, length, gram), later_only, crowd)
    first = F.shiftright("place", 24)
    done = kept.where("settled").select("doc_id", first.alias("first"), (first + F.shiftright("place", 12).bitwiseAND(0xFFF) + length).alias("end"))

    def with_text(where: str) -> DataFrame:
        places = kept.where(where).groupBy("doc_id").agg(F.collect_list(F.struct("gram", "place")).alias("places"))
        return docs.join(places.hint("merge"), "doc_id")

    open_runs = with_text("open AND NOT crowded").mapInArrow(_parts(cut, length), OPEN)
    found = done.unionByName(
        open_runs.repartition("gram").sortWithinPartitions("gram", "doc_id").mapInArrow(compare, "doc_id long, first long, end long")
    )
    if not kept.where("open AND crowded").isEmpty():
        windows = _classified(with_text("open AND crowded").mapInArrow(_single_windows(units, length), ANCHORS))
        # Equal windows of crowded grams meet here; other grams cannot hold them.
        found = found.unionByName(windows.where(settled).select("doc_id", first.alias("first"), (first + length).alias("end")))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def covered(spans: list[dict] | None, n: int) -> np.ndarray:
    """Which of ``n`` units the spans cover."""
    steps = np.zeros(n + 1, np.int64)
    if spans:
        np.add.at(steps, [s["first"] for s in spans], 1)
        np.add.at(steps, [s["end"] for s in spans], -1)
    return np.cumsum(steps[:n]) > 0
