"""Choose a forest's settings by cross-validation and retrain it on booked prices.

Folds follow from a hash of the listing's id, so every copy of a listing is in the same
fold and every candidate is measured on the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.functions.columns import finite, split_bucket
from tablefit.operators.evaluate import compare_predictions
from tablefit.operators.models import FittedChain, ForestSettings, fit_forest_chains
from tablefit.operators.requests import BOOKED
from tablefit.schema import KEY, LABEL, PREDICTION, REQUEST_INPUTS

FOLDS = 3
CANDIDATES = [ForestSettings(num_trees=trees, max_depth=depth) for trees in (20, 50) for depth in (5, 10)]


@dataclass(frozen=True)
class Trial:
    """A candidate with its error over the folds that had rows to measure."""

    settings: ForestSettings
    rows: int
    rmse: float | None


def measure_chains(chains: list[FittedChain], rows: DataFrame, label: str = LABEL) -> list[tuple[int, float | None, float | None]]:
    """(rows, RMSE, MAE) of each chain over the same rows, read once.

    The chains must share their features, as those of :func:`fit_forest_chains` do.
    """
    first = chains[0]
    scored = first.model.transform(rows.where(first.known_labels(rows))).withColumnRenamed(PREDICTION, "_model_0")
    for i, chain in enumerate(chains[1:], 1):
        scored = chain.model.stages[-1].copy().setPredictionCol(f"_model_{i}").transform(scored)
    found = compare_predictions(scored, {str(i): f"_model_{i}" for i in range(len(chains))}, label).collect()
    return [(r["rows"], r["rmse"], r["mae"]) for r in sorted(found, key=lambda r: int(r["model"]))]


def cross_validate(train: DataFrame, candidates: list[ForestSettings] = CANDIDATES, folds: int = FOLDS, key: str = KEY) -> list[Trial]:
    """Measure every candidate on each fold after fitting it on the others.

    Scaling and vocabularies are learned without the fold too.  A fold's rows with labels
    that the others lack are not measured.  The error is the mean of the folds' root mean
    squared errors, folds without measured rows left out.
    """
    folded = train.withColumn("_fold", split_bucket(key) % folds).persist(StorageLevel.MEMORY_AND_DISK)
    measured: list[list[tuple[int, float]]] = [[] for _ in candidates]
    try:
        held = {r["_fold"] for r in folded.select("_fold").distinct().collect()}
        for fold in sorted(held) if len(held) > 1 else []:
            chains = fit_forest_chains(folded.where(F.col("_fold") != fold).drop("_fold"), candidates)
            for found, (rows, rmse, _) in zip(measured, measure_chains(chains, folded.where(F.col("_fold") == fold).drop("_fold")), strict=True):
                if rows:
                    found.append((rows, rmse))
    finally:
        folded.unpersist()
    return [
        Trial(c, sum(n for n, _ in found), sum(e for _, e in found) / len(found) if found else None)
        for c, found in zip(candidates, measured, strict=True)
    ]


def best_trial(trials: list[Trial]) -> Trial:
    """The trial with the lowest error; ties go to fewer trees, then less depth."""
    return min(trials, key=lambda t: (t.rmse is None, t.rmse or 0.0, t.settings.num_trees, t.settings.max_depth))


def booked_requests(requests: DataFrame, bookings: DataFrame, before: str | None = None) -> DataFrame:
    """Requests with the finite price that their latest booking record holds.

    With ``before``, only requests received and outcomes recorded before that time count.
    """
    if before is not None:
        time = F.lit(before).cast("timestamp")
        requests, bookings = requests.where(F.col("received_at") < time), bookings.where(F.col("recorded_at") < time)
    latest = bookings.groupBy("request_id").agg(F.max_by(BOOKED, "recorded_at").alias(BOOKED)).where(finite(BOOKED))
    return requests.join(latest, "request_id")


def as_training_rows(booked: DataFrame) -> DataFrame:
    """Booked requests in the form that a price model is fitted on, the booked price as its label."""
    return booked.select(F.col("request_id").cast("string").alias(KEY), *REQUEST_INPUTS, F.col(BOOKED).alias(LABEL))
