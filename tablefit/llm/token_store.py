"""Token ids of a corpus as raw files with constant-time access by document key.

A shard is two files: ``.ids`` holds nothing but the ids, document after document
in ascending key order, as little-endian integers of the smallest width that the
vocabulary allows; ``.index`` holds a minimal perfect hash of the keys.  The hash
gives each stored key its own slot, which holds a fingerprint to tell strangers
apart, the document's offset in the shard and its length.

``write_tokens`` commits a store by writing its manifest last, so files of lost
or repeated tasks are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefit.llm.batches import runs
from tablefit.llm.hashing import mix
from tablefit.llm.token_cache import worker_tokenizer

_BATCH = 64
_SPREAD = 1.5
_MANIFEST = "shard int, path string, width int, n_docs long, n_tokens long"


def document_keys(ids: np.ndarray) -> np.ndarray:
    """A distinct key per row of ascending ids; rows that repeat an id are told apart by their turn."""
    starts, ends = runs(ids)
    turn = (np.arange(len(ids)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    return mix(ids.astype(np.int64).view(np.uint64)) + turn * np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Maps ``n`` known keys to the slots 0 to n - 1, about three bits a key.

    Each level has somewhat more bits than keys left; a bit is set where exactly
    one key falls, and the other keys go on to the next level.  A key's slot is
    the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self._before = np.cumsum(np.bitwise_count(words).astype(np.int64)) - np.bitwise_count(words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = -(-int(len(keys) * _SPREAD + 1) // 64) * 64
            at = cls._places(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(words), np.array(sizes, np.int64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for some keys that were never stored."""
        found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._places(keys[left], level, size)
            word, bit = self.words[base + at // 64], (at % 64).astype(np.uint64)
            here = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self._before[base + at // 64] + below)[here]
            left, base = left[~here], base + size // 64
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def _write_shard(folder: str, tokenizer: str, end_id: int, width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_tokenizer(tokenizer, spaces_count=True)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}"
        store, local = fs.FileSystem.from_uri(path)
        docs, sizes = [], []
        with store.open_output_stream(f"{local}.ids") as out:
            for batch in batches:
                docs.append(batch.column("doc_id").to_numpy())
                for start in range(0, batch.num_rows, _BATCH):
                    for ids in encoder.encode(batch.column("text").slice(start, _BATCH).to_pylist()):
                        sizes.append(len(ids) + 1)
                        out.write(np.append(ids, end_id).astype(f"<u{width}").tobytes())
        if not sizes:
            store.delete_file(f"{local}.ids")
            return
        ids, sizes = np.concatenate(docs), np.array(sizes, np.int64)
        keys = document_keys(ids)
        index = PerfectHash.build(keys)
        slots = index.slots(keys)
        starts, lengths, prints = np.empty_like(sizes), np.empty_like(sizes), np.empty(len(sizes), np.uint32)
        starts[slots], lengths[slots], prints[slots] = np.cumsum(sizes) - sizes, sizes, _fingerprints(keys)
        packed = io.BytesIO()
        np.savez(packed, words=index.words, sizes=index.sizes, starts=starts, lengths=lengths, prints=prints, doc_ids=ids)
        with store.open_output_stream(f"{local}.index") as out:
            out.write(packed.getvalue())
        yield pa.record_batch(
            [pa.array([x], t) for x, t in ((shard, pa.int32()), (path, pa.string()), (width, pa.int32()), (len(ids), pa.int64()), (int(sizes.sum()), pa.int64()))],
            ["shard", "path", "width", "n_docs", "n_tokens"],
        )

    return rows


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text and write the store to ``folder``, a new shared folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer``
    is a byte-level ``tokenizers`` file that the driver and every executor can open.  Each
    document ends with ``end_id``; a null text counts as empty.  Rows without an
    id have no key and are left out.
    """
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    store, local = fs.FileSystem.from_uri(folder)
    store.create_dir(local, recursive=True)
    shards.mapInArrow(_write_shard(folder, tokenizer, end_id, width), _MANIFEST).write.parquet(f"{folder}/manifest")


class TokenShard:
    """One shard, opened for access by document id."""

    def __init__(self, path: str, width: int):
        self._store, self._local = fs.FileSystem.from_uri(path)
        with self._store.open_input_file(f"{self._local}.index") as f:
            index = np.load(io.BytesIO(f.read()))
        self.doc_ids = index["doc_ids"]
        self._hash = PerfectHash(index["words"], index["sizes"])
        self._starts, self._lengths, self._prints = (index[k] for k in ("starts", "lengths", "prints"))
        self._ids = self._store.open_input_file(f"{self._local}.ids")
        self._width = width

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length of each key's document in this shard; -1 where it isn't stored."""
        slots = self._hash.slots(keys)
        known = (slots >= 0) & (self._prints[slots] == _fingerprints(keys))
        return np.where(known, self._starts[slots], -1), np.where(known, self._lengths[slots], -1)

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from offset ``start``."""
        return np.frombuffer(self._ids.read_at(length * self._width, start * self._width), f"<u{self._width}")


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = TokenShard(row["path"], row["width"])
            starts, lengths = shard.find(document_keys(shard.doc_ids))
            for at in range(0, len(starts), _BATCH):
                part = slice(at, at + _BATCH)
                # Neighbouring documents lie side by side and come with one request.
                begins, ends = starts[part], starts[part] + lengths[part]
                low = begins.min()
                stored = shard.read(int(low), int(ends.max() - low)).astype("<u4")
                ids = [stored[a:b].tobytes() for a, b in zip(begins - low, ends - low, strict=True)]
                yield pa.record_batch([shard.doc_ids[part], starts[part] + row["before"], pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in the store) and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers.  The manifest has
    one row per shard.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/manifest").withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # A task for each shard: the few rows of the manifest would else be read as one partition.
    return shards.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(_read_shards, "doc_id long, start long, ids binary")
