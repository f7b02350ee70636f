"""Score text quality with random Fourier features over document statistics.

Statistics of a text (repetition, symbols, capitals, line and word lengths) are
mapped to cosines of random directions, which approximate a Gaussian kernel.
Ridge regression on them needs only sums over rows, which each partition adds up.
Isotonic regression then turns raw scores into probabilities of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from tablefit.llm.batches import small
from tablefit.llm.hashing import word_units

FEATURES = 192
WIDTH = 3.0
RIDGE = 1e-3
BINS = 500
_ADDERS = 16
_KINDS = np.full(256, 4)  # letters in lower case and bytes beyond ASCII
_KINDS[:128] = 0  # symbols
_KINDS[[9, 10, 11, 12, 13, 32]] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[ord("A") : ord("Z") + 1] = 3
_KINDS[ord("a") : ord("z") + 1] = 4
_MARKS = b"!|*#%&$.,{}<>="
STATISTICS = 13 + len(_MARKS)


def text_statistics(text: bytes) -> np.ndarray:
    """What is measured of a text; all zero for an empty one."""
    found = np.zeros(STATISTICS)
    data = np.frombuffer(text, np.uint8)
    words = word_units(text)
    n = len(words)
    if not n:
        return found
    counts = np.bincount(data, minlength=256)
    kinds = np.bincount(_KINDS, counts, 5)
    distinct, often = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(3) + words[:-1]) if n > 1 else distinct
    lines = text.count(b"\n") + 1
    letters = max(1.0, kinds[3] + kinds[4])
    found[:13] = (
        np.log1p(n) / 3,
        np.log1p(len(data) / n),
        kinds[0] / n,
        kinds[2] / n,
        kinds[3] / letters,
        len(distinct) / n**0.8,
        often.max() / n,
        np.mean(words[1:] == words[:-1]) if n > 1 else 0,
        len(pairs) / max(1, n - 1),
        np.log1p(n / lines),
        letters / len(data),
        np.sqrt(kinds[3] / n),
        np.sqrt(kinds[0] / len(data)),
    )
    found[13:] = np.sqrt(counts[list(_MARKS)] / n)
    return found


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        rows = [text_statistics(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row; a null text counts as empty."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(_statistics, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random directions, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        draw = np.random.default_rng(5)
        turns = draw.standard_normal((STATISTICS, FEATURES)) / WIDTH
        waves = np.cos((statistics - self.mean) / self.spread @ turns + draw.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(statistics))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _added(rows: DataFrame, measure, size: int) -> np.ndarray:
    """The sum over all rows of ``measure(batch)``, an array of ``size`` numbers.

    Partitions add up their rows, a fixed number of tasks add up the partitions.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = sum((measure(b) for b in batches if b.num_rows), np.zeros(size))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() % _ADDERS]), pa.array([total.tobytes()])], ["adder", "part"])

    def adder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column("part").to_pylist():
                total += np.frombuffer(part)
        yield pa.record_batch([pa.array([total.tobytes()])], ["part"])

    parts = rows.mapInArrow(partition, "adder long, part binary").repartition(_ADDERS, "adder").mapInArrow(adder, "part binary")
    return sum((np.frombuffer(r["part"]) for r in parts.toLocalIterator()), np.zeros(size))


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on every row of ``statistics`` and a ``quality`` of 0 or 1; both labels are needed."""
    rows = labelled.where("quality IN (0, 1)").select("statistics", F.col("quality").cast("double"))

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch)
        return np.concatenate([[len(x), batch.column("quality").to_numpy().sum()], x.sum(axis=0), (x * x).sum(axis=0)])

    n, good, *sums = _added(rows, moments, 2 + 2 * STATISTICS)
    if not 0 < good < n:
        raise ValueError("labels of both kinds are needed to learn quality")
    mean, square = np.array(sums[:STATISTICS]) / n, np.array(sums[STATISTICS:]) / n
    spread = np.sqrt(np.maximum(square - mean**2, 1e-6))
    base = QualityModel(mean, spread, np.zeros(0), np.zeros(0), np.zeros(0))
    # Both labels weigh the same in all, however rare one is.
    share = good / n

    def normal(batch: pa.RecordBatch) -> np.ndarray:
        z, y = base.features(_matrix(batch)), batch.column("quality").to_numpy()
        w = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))[:, None]
        return np.concatenate([(z.T @ (z * w)).ravel(), (z * w).T @ y])

    d = FEATURES + 1
    sums = _added(rows, normal, d * d + d)
    weights = np.linalg.solve(sums[: d * d].reshape(d, d) + RIDGE * n / FEATURES * np.eye(d), sums[d * d :])
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        at = np.clip(np.digitize(base.features(_matrix(batch)) @ weights, edges) - 1, 0, BINS - 1)
        return np.concatenate([np.bincount(at, minlength=BINS), np.bincount(at, batch.column("quality").to_numpy(), BINS)])

    seen, ones = _added(rows, histogram, 2 * BINS).reshape(2, BINS)
    used = seen > 0
    return QualityModel(mean, spread, weights, (edges[:-1] + edges[1:])[used] / 2, isotonic(ones[used] / seen[used], seen[used]))


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``measure_texts``; higher is likelier good."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column("doc_id"), model.scores(_matrix(batch))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(rows, "doc_id long, score double")
