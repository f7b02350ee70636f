"""Link documents whose word shingles largely agree, by parity sketches.

Each document's shingles are XOR-hashed into the pieces of a very wide bit
sketch, of which 64-bit digests are kept.  A shingle that only one of two
documents holds changes one piece, so documents that differ in fewer shingles
than there are pieces agree on a whole piece.  Sketches are made
per size band, with more pieces than two linked documents of that band can
differ in, and only documents that share a piece are compared.

Two documents at the threshold still agree on over a third of their pieces.
Large documents therefore keep ``PIECES`` of theirs, and small ones repeat the
sketch under other hashes until they have as many: the chance that a linked pair
shares none is below one in a billion.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.batches import numbers, repeated, runs, small, whole_groups
from tablefit.llm.components import connected_components
from tablefit.llm.hashing import RangeHash, mix, word_units
from tablefit.llm.stored import stored
from tablefit.session import checkpointed

PIECES = 48
BAND = 1.5
_SAMPLE = 96  # shingles, about, in the sketch that sifts candidates
_SIFT = ("sift0", "sift1", "sift2")  # its words of 64 bits
_LEAST = ("least0", "least1", "least2")  # a sketch's smallest keys
BLOCK = 20_000
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, PIECES, dtype=np.uint64)[:, None]


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles, letters A-Z in lower case."""
    units = word_units(text.lower())
    if len(units) > words:
        return np.unique(RangeHash(units).grams(words))
    return RangeHash(units)(np.array([0]), np.array([len(units)])) if len(units) else units


def _bits(least: float) -> tuple[float, float]:
    return (1 - least) / (1 + least), 1 / least


def _sketches(shingles: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """For each size band it belongs to: the band, its pieces' keys and the sifting sketch."""
    apart, larger = _bits(least)
    n = len(shingles)
    own = int(math.log(n) / math.log(BAND))
    for band in {own, int(math.log(n * larger) / math.log(BAND) + 1e-9)}:
        pieces = int(apart * 2 * BAND ** (band + 1)) + 1
        if pieces == 1:  # only equal sets can link
            continue
        repeats, kept = -(-PIECES // pieces), min(pieces, PIECES)
        hashes = mix(shingles[None, :] ^ _SEEDS[:repeats])
        piece = ((hashes >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)).astype(np.int64)
        slot = (piece + np.arange(repeats)[:, None] * kept)[piece < kept]
        by = np.argsort(slot, kind="stable")
        slot, held = slot[by], hashes[piece < kept][by]
        starts, _ = runs(slot)
        if not len(starts):
            continue
        parity = np.bitwise_xor.reduceat(held, starts)
        keys = np.sort(mix(parity ^ mix((slot[starts] + (band + 1) * 4096).astype(np.uint64)))[parity != 0].view(np.int64))
        share = min(1.0, _SAMPLE / BAND ** (band + 1))
        sifted = mix(shingles + np.uint64(band))
        sifted = sifted[(sifted >> np.uint64(11)).astype(np.float64) < share * 2.0**53]
        one, word = np.uint64(1) << (sifted & np.uint64(63)), (sifted >> np.uint64(6)) % np.uint64(len(_SIFT))
        sift = np.array([np.bitwise_xor.reduce(one[word == i], initial=0) for i in range(len(_SIFT))], np.uint64)
        yield band, keys, sift.view(np.int64).tolist()


def _signatures(words: int, least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                shingles = shingle_set(text, words)
                content = hashlib.md5(shingles.tobytes()).digest()
                out.append((doc, len(shingles), content, None, None, *[None] * len(_SIFT)))
                if len(shingles):
                    out += [(doc, None, None, band, keys, *sift) for band, keys, sift in _sketches(shingles, least)]
            if out:
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), *[pa.int64()] * len(_SIFT))
                names = ["doc_id", "n_shingles", "content", "band", "keys", *_SIFT]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return rows


def _allowed(band: int, least: float) -> int:
    """Most bits in which the sifting sketches of two linked documents differ."""
    apart, _ = _bits(least)
    most = apart * 2 * BAND ** (band + 1)
    share = min(1.0, _SAMPLE / BAND ** (band + 1))
    return int(most if share == 1 else most * share + 6 * math.sqrt(most * share))


def _candidates(least: float):
    """Edges that connect, within each piece's documents, those whose sketches may link.

    Near copies share most of their pieces.  Two documents that both have a smaller
    key among their least ones are connected there, so their edge is left out here.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 50_000):
            key = numbers(table, "key")
            starts, ends = runs(key)
            many = np.repeat(ends - starts > 1, ends - starts)
            if not many.any():
                continue
            docs, key = numbers(table, "doc_id")[many], key[many]
            # Unsigned: of a negative number, bitwise_count counts the bits of its absolute value.
            sift = np.stack([numbers(table, c)[many] for c in _SIFT], axis=1).view(np.uint64)
            least_keys = np.stack([numbers(table, c)[many] for c in _LEAST], axis=1)
            bands = numbers(table, "band")[many]
            limit = np.array([_allowed(b, least) for b in range(int(bands.max()) + 1)])[bands]
            starts, ends = runs(key)
            hub = np.repeat(starts, ends - starts)
            near = np.bitwise_count(sift ^ sift[hub]).sum(axis=1) <= limit
            a, b = [hub[near]], [np.flatnonzero(near)]
            for s, e in zip(*(x[np.add.reduceat(~near, starts) > 0] for x in (starts, ends)), strict=True):
                left = np.arange(s, e)
                queue = [s]
                left = left[1:]
                while len(left):
                    at = queue.pop() if queue else left[0]
                    close = np.bitwise_count(sift[left] ^ sift[at]).sum(axis=1) <= limit[at]
                    queue += left[close & (left != at)].tolist()
                    a.append(np.full(np.count_nonzero(close), at))
                    b.append(left[close])
                    left = left[~close]
            a, b = np.concatenate(a), np.concatenate(b)
            theirs = least_keys[b]
            met = np.zeros(len(a), bool)
            for own in least_keys[a].T:
                met |= (own < key[a]) & (theirs == own[:, None]).any(axis=1)
            pairs = np.unique(docs[np.stack([a, b])[:, (a != b) & ~met]], axis=1)
            yield pa.record_batch([pairs[0], pairs[1]], ["a", "b"])

    return rows


def _sets(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = [shingle_set(t, words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("block"), pa.array(sets, pa.binary())], ["doc_id", "block", "shingles"])

    return rows


def _links(least: float):
    """Exact links that span each component of a block, found by growing one component at a time."""
    percent = round(least * 100)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(small(batches), "task", 1):
            task = numbers(table, "task")
            docs_all, sets_all = numbers(table, "doc_id"), table.column("shingles").to_pylist()
            a, b = [], []
            for s, e in zip(*runs(task), strict=True):
                docs = docs_all[s:e]
                arrays = [np.frombuffer(x, np.uint64) for x in sets_all[s:e]]
                sizes = np.array([len(x) for x in arrays])
                _, flat = np.unique(np.concatenate(arrays), return_inverse=True)
                begins = np.cumsum(sizes) - sizes
                marked = np.zeros(flat.max() + 1, np.int64)
                left, queue, left_flat = np.arange(len(docs)), [], flat
                while len(left):
                    fresh = not queue
                    at = left[0] if fresh else queue.pop()
                    own = flat[begins[at] : begins[at] + sizes[at]]
                    marked[own] = 1
                    both = np.add.reduceat(marked[left_flat], np.cumsum(sizes[left]) - sizes[left])
                    marked[own] = 0
                    linked = 100 * both >= percent * (sizes[left] + sizes[at] - both)
                    queue += left[linked & (left != at)].tolist()
                    a += [int(docs[at])] * int(np.count_nonzero(linked))
                    b += docs[left[linked]].tolist()
                    if linked.any():
                        left_flat = left_flat[np.repeat(~linked, sizes[left])]
                        left = left[~linked]
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows


def link_similar_documents(docs: DataFrame, words: int = 5, least: float = 0.8, block: int = BLOCK) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard index of ``least`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A set holds
    the distinct shingles of ``words`` words (runs of characters other than ASCII
    white space, A-Z lower-cased); a shorter text is one shingle, an empty or null
    text has none and links with nothing.  ``least`` counts in whole percent.
    Returns ``doc_id, n_shingles, component_id``, the last being the smallest id
    reachable by links.  Rows without an id are left out; ids must be unique.

    Equal sets are grouped first and stand as one.  A group of candidates larger
    than ``block`` is dealt over tasks that each compare two parts of it.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    schema = "doc_id long, n_shingles long, content binary, band int, keys array<long>" + "".join(f", {c} long" for c in _SIFT)
    signed = checkpointed(texts.mapInArrow(_signatures(words, least), schema))
    sizes = signed.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "content")
    heads = stored(sizes.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("head")))
    sketches = signed.where("keys IS NOT NULL").drop("n_shingles", "content")
    keyed = sketches.join(heads.selectExpr("head AS doc_id"), "doc_id", "left_semi").select(F.explode("keys").alias("key"), "doc_id", "band")
    # Few keys are shared, so only their rows are given the sifting sketch.
    shared = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(lambda rows: repeated(rows, "key"), "key long, doc_id long, band int")
    least_keys = [F.coalesce(F.get("keys", F.lit(i)), F.get("keys", F.lit(0))).alias(c) for i, c in enumerate(_LEAST)]
    met = shared.join(sketches.select("doc_id", "band", *_SIFT, *least_keys), ["doc_id", "band"])
    near = met.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_candidates(least), "a long, b long")
    blocks = checkpointed(connected_components(near).selectExpr("node AS doc_id", "component AS block"))
    parts = blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    # Texts are shuffled at every size: the candidates grow with them.
    sets = texts.join(blocks.hint("shuffle_hash"), "doc_id").mapInArrow(_sets(words), "doc_id long, block long, shingles binary").join(parts, "block")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = sets.withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    task = F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))
    links = (
        dealt.select(task.alias("task"), "doc_id", "shingles")
        .repartition("task")
        .sortWithinPartitions("task", "doc_id")
        .mapInArrow(_links(least), "a long, b long")
    )
    groups = connected_components(links).selectExpr("node AS head", "component")
    return (
        sizes.join(heads, "content", "left")
        .join(groups, "head", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "head", "doc_id").alias("component_id"))
    )
