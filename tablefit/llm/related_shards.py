"""Deal documents to shards so that documents with like terms meet in one.

Every document is projected to a few dimensions, its rare terms weighing most.  A
tree learned from a sample divides documents along the direction in which they
differ most, until each leaf holds one shard.  Documents that nothing tells apart,
such as copies, are dealt by id when they fill more than one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from tablefit.llm.batches import runs
from tablefit.llm.hashing import mix

_DIMENSIONS = 64
_K1, _B = 1.2, 0.75
_FEWEST, _APART = 32, 1e-5


@dataclass(frozen=True)
class TermWeights:
    """BM25 weights from a whole corpus: each term's rarity and the mean length of documents."""

    rarity: np.ndarray
    mean_size: float

    @classmethod
    def of(cls, held: np.ndarray, docs: int, ids: int) -> TermWeights:
        """From the number of documents that hold each term, of all documents and of all ids."""
        return cls(np.log1p((docs - held + 0.5) / (held + 0.5)), ids / max(docs, 1))

    def postings(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, document and weight of each pair that occurs, ordered by term and document."""
        sizes = np.array([len(d) for d in docs])
        # A shard has millions of ids, so the pairs are made and sorted in place.
        pairs = np.concatenate(docs).astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= np.repeat(np.arange(len(docs), dtype=np.uint32), sizes)
        pairs.sort()
        starts, ends = runs(pairs)
        pairs = pairs[starts]
        own = (pairs & np.uint64(0xFFFFFFFF)).view(np.int64)
        pairs >>= np.uint64(32)
        terms = pairs.view(np.int64)
        often = ends - starts
        return terms, own, often * (_K1 + 1) / (often + _K1 * (1 - _B + _B * sizes[own] / self.mean_size)) * self.rarity[terms]


class Projection:
    """Random directions for terms; a document lies in the weighted sum of its terms'."""

    def __init__(self, weights: TermWeights):
        self._weights = weights
        self._terms = np.random.default_rng(0).standard_normal((len(weights.rarity), _DIMENSIONS), np.float32)

    def __call__(self, docs: list[np.ndarray]) -> np.ndarray:
        """A vector of length one for each document."""
        terms, own, weights = self._weights.postings(docs)
        by = np.argsort(own, kind="stable")
        found = np.add.reduceat(self._terms[terms[by]] * weights[by, None].astype(np.float32), runs(own[by])[0])
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class ShardTree:
    """Inner nodes by number; leaves are the complements of theirs."""

    directions: list[np.ndarray] = field(default_factory=list)
    limits: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: list[tuple[int, int]] = field(default_factory=list)  # first shard and number of shards
    root: int = -1

    @classmethod
    def learn(cls, vectors: np.ndarray, sizes: np.ndarray, shards: int) -> ShardTree:
        """A tree whose shards hold about equal parts of the sample's ``sizes``."""
        tree = cls()
        tree.root = tree._grow(vectors, sizes, 0, shards)
        return tree

    def _grow(self, vectors: np.ndarray, sizes: np.ndarray, first: int, shards: int) -> int:
        if shards > 1 and len(vectors) >= _FEWEST:
            apart = vectors - vectors.mean(axis=0)
            direction = np.linalg.eigh(apart.T @ apart)[1][:, -1]
            along = vectors @ direction
            order = np.argsort(along)
            gaps = np.flatnonzero(np.diff(along[order]) > _APART)
            if len(gaps):
                share = np.cumsum(sizes[order])[gaps] / sizes.sum()
                cut = int(np.argmin(np.abs(share - shards // 2 / shards)))
                limit = float(along[order[gaps[cut] : gaps[cut] + 2]].mean())
                low, left = along <= limit, int(np.clip(round(share[cut] * shards), 1, shards - 1))
                node = len(self.limits)
                self.directions.append(direction)
                self.limits.append(limit)
                self.children.append([])
                self.children[node] = [
                    self._grow(vectors[low], sizes[low], first, left),
                    self._grow(vectors[~low], sizes[~low], first + left, shards - left),
                ]
                return node
        self.leaves.append((first, shards))
        return -len(self.leaves)

    def shards(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The shard of each document, from its vector and id."""
        node = np.full(len(vectors), self.root)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            along = np.einsum("ij,ij->i", vectors[inner], np.array(self.directions)[at])
            node[inner] = np.array(self.children)[at, (along > np.array(self.limits)[at]).astype(int)]
        first, parts = np.array(self.leaves)[-node - 1].T
        return first + (mix(ids.astype(np.uint64)) % parts.astype(np.uint64)).astype(np.int64)
