"""Language identification by error-correcting output codes.

Every language gets a codeword of bits, far from the others'.  One binary
classifier per bit, over hashed character n-grams, predicts that bit of a text;
the language whose codeword costs the least weighted loss wins.  A close second
marks the text as ambiguous.

Training needs only n-gram counts per language.  They are summed over all
labelled rows in Spark and have a fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.hashing import mix

BUCKETS = 4096
AMBIGUOUS = 0.9
UNKNOWN = "und"
_GRAMS = (1, 2, 3)
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> np.ndarray | None:
    """Hashed counts of the letter n-grams within words; None without any letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTER[codes]
    if not letters.any():
        return None
    units = np.where(letters, codes, 32).astype(np.uint64)
    counts = np.zeros(BUCKETS)
    for n in _GRAMS:
        if len(units) < n:
            break
        gram, inner = units[: len(units) - n + 1], letters[: len(units) - n + 1]
        for k in range(1, n):
            gram = gram << np.uint64(21) | units[k : len(units) - n + 1 + k]
            inner = inner | letters[k : len(units) - n + 1 + k]
        hashed = (mix(gram + np.uint64(n)) >> np.uint64(52)).astype(np.int64)
        counts += np.bincount(hashed[inner], minlength=BUCKETS)
    return counts


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 per language, chosen so that the closest two rows differ most."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(n, 2)))) + 3)
    draws = (np.random.default_rng(seed).choice([-1, 1], (n, bits)) for seed in range(200))
    return min(draws, key=lambda code: (code @ code.T - 2 * bits * np.eye(n, dtype=int)).max())


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and per bit the weight of every n-gram and a bias."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1 and whether another is nearly as close."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margin = counts @ self.weights / np.sqrt(counts.sum())
        trust = np.abs(margin) / max(np.abs(margin).sum(), 1e-12)
        loss = (trust * np.logaddexp(0, -self.code * margin)).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        others = np.delete(odds, best).max()
        return self.languages[best], float(1 / odds.sum()), bool(others > AMBIGUOUS)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            counts = gram_counts(text)
            if counts is not None:
                total[lang] = total.get(lang, 0) + counts / counts.sum()
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([lang] * len(used)), used.astype(np.int32), counts[used]], ["lang", "bucket", "n"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on every row whose ``text`` and ``lang`` are not null; at least one is needed.

    The driver receives one number per language and n-gram bucket.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    sums = rows.mapInArrow(_language_counts, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    if not languages:
        raise ValueError("no labelled text with a letter to learn languages from")
    counts = np.full((len(languages), BUCKETS), 1e-3)
    counts[sums["lang"].map(languages.index), sums["bucket"]] += sums["n"].to_numpy()
    share = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code == 1).astype(float), (code == -1).astype(float)
    mean = lambda side: (side.T @ share + 1e-9) / np.maximum(side.sum(axis=0), 1)[:, None]
    weights = np.log(mean(ones) / mean(zeros)).T
    weights[:, (ones.sum(axis=0) == 0) | (zeros.sum(axis=0) == 0)] = 0
    return LanguageModel(languages, code, np.clip(weights, -6, 6))


def _predictions(model: LanguageModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                counts = None if text is None else gram_counts(text)
                found.append((UNKNOWN, 0.0, True) if counts is None else model.predict(counts))
            if found:
                yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*found, strict=True))], ["doc_id", "lang_pred", "score", "ambiguous"])

    return rows


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``.

    Only ``text`` is looked at.  A null text, or one without a letter, is ``und``
    with score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predictions(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean"
    )
