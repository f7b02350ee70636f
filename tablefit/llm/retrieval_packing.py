"""Pack documents into training windows together with documents like them.

Documents with like terms are dealt to the same shard, and each shard gets a BM25
inverted index over token ids, weighted by the whole corpus.  A window starts with a seed document and is filled with the unused documents that the
index ranks nearest to the seed.  A document that doesn't fit is cut, and its
rest seeds the next window, so only a task's last window has room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefit.llm.batches import numbers, ranges, runs
from tablefit.llm.related_shards import Projection, ShardTree, TermWeights
from tablefit.llm.stored import stored
from tablefit.llm.token_cache import worker_tokenizer

WINDOW = 4096
SHARD_TOKENS = 4_000_000
SHARD_DOCS = 1 << 16
_BATCH = 64
_COMMON = 8
_FIRST = 64
_LEFT = 0.75  # share of an index's documents below which it drops the used ones
_SAMPLE, _SAMPLE_SHARD = 1 << 18, 200
_PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


class InvertedIndex:
    """BM25 weights of a shard's terms, ordered by term.

    Terms in more than one of ``_COMMON`` documents also have a row with a weight
    for every document, which adds up faster than a list of postings.
    """

    def __init__(self, docs: list[np.ndarray], weights: TermWeights):
        terms, self._docs, self._weights = weights.postings(docs)
        first, last = runs(terms)
        self._terms, self._first, self._held = terms[first], first, last - first
        self._left = np.arange(len(docs))
        common = np.flatnonzero(self._held * _COMMON > len(docs))
        self._row = np.full(len(self._terms), -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), len(docs)), np.float32)
        at = ranges(self._first[common], self._held[common])
        self._rows[np.repeat(np.arange(len(common)), self._held[common]), self._docs[at]] = self._weights[at]

    def _drop_used(self, unused: np.ndarray) -> None:
        """Keep the weights of unused documents alone, so that later searches have fewer to add up."""
        stay = unused[self._left]
        kept = stay[self._docs]
        before = np.append(0, np.cumsum(kept))
        self._first, self._held = before[self._first], before[self._first + self._held] - before[self._first]
        self._docs, self._weights = (np.cumsum(stay) - 1)[self._docs[kept]], self._weights[kept]
        self._rows, self._left = np.compress(stay, self._rows, axis=1), self._left[stay]

    def nearest(self, query: np.ndarray, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with the query, one of the shard's documents, best first.

        Documents once used must stay so.
        """
        if np.count_nonzero(unused) < _LEFT * len(self._left):
            self._drop_used(unused)
        left = self._left
        terms = np.searchsorted(self._terms, np.unique(query))
        rows = self._row[terms]
        terms = terms[rows < 0]
        at = ranges(self._first[terms], self._held[terms])
        scores = (np.bincount(self._docs[at], self._weights[at], len(self._left)) + self._rows[rows[rows >= 0]].sum(axis=0)) * unused[self._left]
        # A window rarely takes more than the first few, so the others are sorted only when asked for.
        last = np.partition(scores, -_FIRST)[-_FIRST] if len(scores) > _FIRST else 0
        for part in (scores >= last, scores < last):
            found = np.flatnonzero(part & (scores > 0))
            yield from left[found[np.argsort(-scores[found], kind="stable")]].tolist()


class _Packer:
    """Hands out room in one window after another."""

    def __init__(self, task: int, window: int):
        self.sequence, self.used, self.window = task << 32, 0, window

    def fill(self, shard: list[tuple[int, np.ndarray]], weights: TermWeights) -> Iterator[tuple]:
        index, unused, next_seed = InvertedIndex([ids for _, ids in shard], weights), np.ones(len(shard), bool), 0
        seed, begin = None, 0
        while True:
            if seed is None:
                while next_seed < len(shard) and not unused[next_seed]:
                    next_seed += 1
                if next_seed == len(shard):
                    return
                seed, begin = next_seed, 0
                unused[seed] = False
            wanted = iter(())
            ids, asked, window = shard[seed][1], False, self.sequence
            current = seed
            while True:
                piece = ids[begin : begin + self.window - self.used]
                yield shard[current][0], begin, len(ids), self.sequence, self.used, piece.astype("<u4").tobytes()
                self.used += len(piece)
                begin += len(piece)
                if self.used == self.window:
                    self.sequence, self.used = self.sequence + 1, 0
                if begin < len(ids):
                    seed = current
                    break
                seed = None
                if self.sequence != window:
                    break
                if not asked:
                    wanted, asked = index.nearest(ids, unused), True
                current = next(wanted, None)
                if current is None:
                    break
                unused[current] = False
                ids, begin = shard[current][1], 0


def _token_ids(tokenizer: str, end_id: int, terms: int, kind: str):
    """Each document's ids; a task's last row counts the documents that hold each term, and all ids."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = worker_tokenizer(tokenizer, spaces_count=False), np.zeros(terms + 1, np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("counts", pa.list_(pa.int64()))])
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                found = [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(part.column("text").to_pylist())]
                holds = np.zeros((len(found), terms), bool)
                holds[np.repeat(np.arange(len(found)), [len(ids) for ids in found]), np.concatenate(found)] = True
                counts[:-1] += np.add.reduce(holds, axis=0, dtype=np.uint8)  # a batch has fewer than 256 documents
                counts[-1] += sum(map(len, found))
                binary = pa.array([ids.astype(kind).tobytes() for ids in found], pa.binary())
                yield pa.record_batch([part.column("doc_id"), binary, pa.nulls(len(found), schema.field("counts").type)], schema=schema)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts], schema.field("counts").type)], schema=schema)

    return rows


def _documents(batch: pa.RecordBatch, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(ids, kind) for ids in batch.column("ids").to_pylist()]


def _vectors(weights: TermWeights, kind: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project = Projection(weights)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                docs = _documents(batch.slice(start, _BATCH), kind)
                yield pa.record_batch([pa.array([v.tobytes() for v in project(docs)]), pa.array([len(d) for d in docs], pa.int64())], ["vector", "size"])

    return rows


def _dealt(weights: TermWeights, tree: ShardTree, kind: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project = Projection(weights)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                ids = part.column("doc_id").fill_null(0).to_numpy()
                shards = tree.shards(project(_documents(part, kind)), ids)
                yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(shards)], ["doc_id", "ids", "shard"])

    return rows


def _pieces(weights: TermWeights, window: int, kind: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = _Packer(TaskContext.get().partitionId(), window)
        names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]

        def packed() -> Iterator[pa.RecordBatch]:
            found = list(packer.fill(shard, weights))
            for at in range(0, len(found), 4096):
                columns = zip(*found[at : at + 4096], strict=True)
                yield pa.record_batch([pa.array(x, pa.binary() if n == "ids" else pa.int64()) for n, x in zip(names, columns, strict=True)], names)

        shard, current = [], None
        for batch in batches:
            docs = list(zip(batch.column("doc_id").to_pylist(), _documents(batch, kind), strict=True))
            shards = numbers(batch, "shard")
            for start, end in zip(*runs(shards), strict=True):
                if shard and shards[start] != current:
                    yield from packed()
                    shard = []
                current = shards[start]
                shard += docs[start:end]
        if shard:
            yield from packed()

    return rows


def _shard_tree(tokens: DataFrame, weights: TermWeights, kind: str, docs: int, shards: int) -> ShardTree:
    """Learn from at most ``_SAMPLE`` documents, which the driver receives as short vectors."""
    if shards == 1:
        return ShardTree.learn(np.zeros((0, 1)), np.zeros(0), 1)
    share = min(1.0, min(_SAMPLE, _SAMPLE_SHARD * shards) / docs)
    sample = tokens.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = sample.select("ids").mapInArrow(_vectors(weights, kind), "vector binary, size long").toPandas()
    vectors = np.frombuffer(b"".join(found["vector"]), np.float32).reshape(len(found), -1)
    return ShardTree.learn(vectors, found["size"].to_numpy(), shards)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Lay every text's token ids into sequences of at most ``window`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer``
    is a ``tokenizers`` file that drops white space.  Each document ends with
    ``end_id``; a null text counts as empty.  Returns one row per piece:
    ``doc_id``, ``start`` (its document's ids before it), ``doc_tokens``,
    ``sequence_id``, ``offset`` there and ``ids`` (binary, little-endian unsigned
    32-bit integers).  Each id lies in exactly one piece.

    Texts are encoded once and their ids stored.  Shards hold about
    ``shard_tokens`` ids; a document only finds neighbours in its own.
    """
    terms = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = "<u2" if terms <= 1 << 16 else "<u4"
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_token_ids(tokenizer, end_id, terms, kind), "doc_id long, ids binary, counts array<long>"))
    counts = np.zeros(terms + 1, np.int64)
    for term, n in rows.select(F.posexplode("counts").alias("term", "n")).where("n > 0").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    n_docs, n_ids = int(counts[end_id]), int(counts[-1])
    weights = TermWeights.of(counts[:-1], n_docs, n_ids)
    shards = max(1, round(n_ids / shard_tokens), -(-n_docs // SHARD_DOCS))
    tokens = rows.where("ids IS NOT NULL").select("doc_id", "ids")
    tree = _shard_tree(tokens, weights, kind, n_docs, shards)
    tasks = max(1, min(shards, tokens.rdd.getNumPartitions()))
    dealt = tokens.mapInArrow(_dealt(weights, tree, kind), "doc_id long, ids binary, shard long")
    by_task = dealt.repartitionById(tasks, F.expr(f"CAST(shard * {tasks} DIV {shards} AS int)")).sortWithinPartitions("shard", "doc_id")
    return by_task.mapInArrow(_pieces(weights, window, kind), _PIECES)
