"""End-to-end jobs: profile an export, train and save a model, score requests.

Each job takes DataFrames and output paths from its caller and returns lazy
DataFrames; the only eager work is what a step needs to finish (a fit, a save,
a write).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.columns import has_rooms
from tablefit.operators import profile
from tablefit.operators.models import FittedChain, ForestSettings, fit_forest_chain, fit_linear_chain
from tablefit.operators.evaluate import compare_predictions
from tablefit.operators.prepare import complete_cases, split
from tablefit.operators.requests import BOOKED, assess_requests, distinct_requests, scorable
from tablefit.operators.store import ModelService, bind_to_signature, load_chain, save_chain
from tablefit.operators.tuning import CANDIDATES, Trial, as_training_rows, best_trial, booked_requests, cross_validate, measure_chains
from tablefit.schema import KEY, LABEL, LISTING_COLUMNS, PREDICTION
from tablefit.sources.csv_lines import ParsedLines, parse_export_lines


@dataclass(frozen=True)
class ExportProfile:
    """What profiling an export produces; every part is computed when asked for."""

    parsed: ParsedLines
    rows: DataFrame
    rejects: DataFrame
    counts: DataFrame
    description: DataFrame
    preview: DataFrame

    @property
    def summary(self) -> DataFrame:
        """The per-state summary; ranking it runs the plan below it."""
        return profile.order_groups_by_size(self.rows)

    def write(self, folder: str) -> None:
        """Write ``rejects``, ``counts``, ``description``, ``preview`` and
        ``summary`` to a new folder, parsing the export once."""
        self.parsed.assessed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for part in ("rejects", "counts", "description", "preview", "summary"):
                getattr(self, part).write.parquet(f"{folder}/{part}")
        finally:
            self.parsed.assessed.unpersist()

    def show(self) -> int:
        """Print counts, preview, description and the ranked summary; return
        the number of lines set aside.

        The parsed lines are kept (memory, spilling to disk) for these five
        actions, so the export is parsed once, and released afterwards.
        """
        self.parsed.assessed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.counts.show()
            self.preview.show()
            self.description.show()
            self.summary.orderBy("rank").show()
            return self.rejects.count()
        finally:
            self.parsed.assessed.unpersist()


def profile_export(lines: DataFrame) -> ExportProfile:
    """Parse export lines, set bad lines aside and profile the listing rows.

    Flags become booleans as in :func:`profile.cast_flags`; the per-state
    summary is ranked by size.
    """
    parsed = parse_export_lines(lines)
    rows = profile.cast_flags(parsed.rows().select(*LISTING_COLUMNS))
    return ExportProfile(
        parsed=parsed,
        rows=rows,
        rejects=parsed.rejects(),
        counts=profile.row_counts(rows),
        description=profile.describe_columns(rows),
        preview=profile.preview_rows(rows),
    )


@dataclass(frozen=True)
class TrainedModel:
    """A fitted chain, where it was saved, and its held-out scores."""

    chain: FittedChain
    path: str
    validation_scores: DataFrame
    display: DataFrame


def _export_listings(lines: DataFrame) -> DataFrame:
    return parse_export_lines(lines).rows().select(*LISTING_COLUMNS)


def _train_and_save(
    spark: SparkSession, listings: DataFrame, model_path: str, fit
) -> TrainedModel:
    complete = complete_cases(listings)
    train, validation = split(complete)
    chain = fit(train)
    save_chain(spark, chain, model_path)
    scored = chain.score(validation)
    scores = scored.select(KEY, LABEL, PREDICTION)
    # Ten scored rows with rooms, the same ten on every run (a top-k by id).
    display = (
        scored.where(has_rooms()).select(KEY, "bedrooms", "bathrooms", LABEL, PREDICTION).orderBy(KEY, LABEL).limit(10)
    )
    display.show(truncate=False)
    return TrainedModel(chain, model_path, scores, display)


def train_forest_from_export(
    spark: SparkSession, lines: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> TrainedModel:
    """Parse the export, keep complete rows, split by id, fit the forest chain
    on training rows, save it with its signature and score held-out rows."""
    return _train_and_save(spark, _export_listings(lines), model_path, lambda t: fit_forest_chain(t, settings))


def train_linear_from_export(spark: SparkSession, lines: DataFrame, model_path: str) -> TrainedModel:
    """The same job with the least-squares chain."""
    return _train_and_save(spark, _export_listings(lines), model_path, fit_linear_chain)


@dataclass(frozen=True)
class ScoredRequests:
    predictions: DataFrame
    rejects: DataFrame


def score_saved_model(
    spark: SparkSession, model_path: str, requests: DataFrame, predictions_path: str, rejects_path: str
) -> ScoredRequests:
    """Load a saved chain and score each distinct request once.

    Requests are checked against the saved signature first; those with a
    missing input or an unseen label are written to ``rejects_path`` with the
    reason, predictions to ``predictions_path``.
    """
    loaded = load_chain(spark, model_path)
    bound = bind_to_signature(requests, loaded.input_types())
    assessed = assess_requests(distinct_requests(bound), loaded.chain.vocabularies)
    assessed = assessed.persist()
    try:
        assessed.where(F.col("reason").isNotNull()).select(
            "request_id", "received_at", "reason", "column"
        ).write.parquet(rejects_path)
        good = assessed.where(F.col("reason").isNull()).drop("reason", "column")
        loaded.chain.model.transform(good).select("request_id", PREDICTION).write.parquet(predictions_path)
    finally:
        assessed.unpersist()
    return ScoredRequests(spark.read.parquet(predictions_path), spark.read.parquet(rejects_path))


@dataclass(frozen=True)
class TunedModel:
    """The trials of a tuning run, the best one, its saved model and that model's held-out RMSE."""

    trials: list[Trial]
    best: Trial
    path: str
    validation_rmse: float | None


def tune_forest_from_export(
    spark: SparkSession, lines: DataFrame, model_path: str, candidates: list[ForestSettings] = CANDIDATES
) -> TunedModel:
    """Cross-validate the candidates on training rows, refit the best on all of them and save it.

    Validation rows are only read once the choice is made.
    """
    complete = complete_cases(_export_listings(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, validation = split(complete)
        trials = cross_validate(train, candidates)
        best = best_trial(trials)
        chain = fit_forest_chain(train, best.settings)
        save_chain(spark, chain, model_path)
        rmse = measure_chains([chain], validation)[0][1]
    finally:
        complete.unpersist()
    return TunedModel(trials, best, model_path, rmse)


@dataclass(frozen=True)
class Comparison:
    """A model's error on the test rows of a retraining run."""

    model: str
    training_rows: int | None
    rows: int
    rmse: float | None
    mae: float | None
    in_service: bool


def retrain_on_bookings(
    spark: SparkSession,
    service: ModelService,
    requests: DataFrame,
    bookings: DataFrame,
    cutoff: str,
    candidate_path: str,
    settings: ForestSettings = ForestSettings(),
) -> list[Comparison]:
    """Fit a candidate on what stays were booked at before ``cutoff`` and put it in service if it errs less.

    ``cutoff`` is an ISO time with its offset from UTC.  Both models are measured on the same later requests: those whose stay was booked in the
    end and whose labels both know.  Nothing received or recorded from the cut-off on
    reaches the candidate.  The model in service stays unless the candidate's RMSE is
    lower, and its files stay in any case.
    """
    current_path = service.current(spark)
    current = load_chain(spark, current_path)
    bound = bind_to_signature(distinct_requests(requests), current.input_types())
    known = scorable(bound, current.chain.vocabularies).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidate = fit_forest_chain(as_training_rows(booked_requests(known, bookings, cutoff)), settings)
        save_chain(spark, candidate, candidate_path)
        later = booked_requests(known.where(F.col("received_at") >= F.lit(cutoff).cast("timestamp")), bookings)
        inputs = [*current.input_types(), BOOKED]
        scored = current.chain.model.transform(later.where(candidate.known_labels(later)).select(*inputs))
        both = candidate.model.transform(scored.select(*inputs, F.col(PREDICTION).alias("_current")))
        errors = {r["model"]: r for r in compare_predictions(both, {"current": "_current", "candidate": PREDICTION}, BOOKED).collect()}
    finally:
        known.unpersist()
    wins = errors["candidate"]["rows"] > 0 and errors["candidate"]["rmse"] < errors["current"]["rmse"]
    if wins:
        service.put(spark, candidate_path)
    return [
        Comparison(name, chain.training_rows, errors[name]["rows"], errors[name]["rmse"], errors[name]["mae"], wins == (name == "candidate"))
        for name, chain in (("current", current.chain), ("candidate", candidate))
    ]
