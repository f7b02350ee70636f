"""Choosing forest settings by cross-validation, and retraining on booked prices."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tablefit.functions.columns import is_training, split_bucket
from tablefit.operators import evaluate, store, tuning
from tablefit.operators.models import ForestSettings, fit_forest_chain, fit_forest_chains
from tablefit.operators.prepare import training_rows
from tablefit.plans import jobs
from tablefit.session import new_run_dir, table_path
from tablefit.sources.tables import read_export_lines, read_listings, read_requests

SMALL = [ForestSettings(num_trees=n, max_depth=d) for n in (2, 4) for d in (1, 3)]
CUTOFF = "2026-03-22T00:00:00Z"


def rules(chain):
    """The trees of a forest as text; the first line of a description names the object."""
    return [t.toDebugString.split("\n", 1)[1] for t in chain.model.stages[-1].trees]


def test_error_is_the_mean_over_folds_fitted_apart(spark, sf001):
    train = training_rows(read_listings(spark, sf001))
    trials = tuning.cross_validate(train, SMALL)
    assert len({t.rows for t in trials}) == 1 and 0 < trials[0].rows <= train.count()
    errors = []
    for fold in range(3):
        inside = split_bucket() % 3 == fold
        chain = fit_forest_chain(train.where(~inside), SMALL[3])
        errors.append(evaluate.regression_metrics(chain.score(train.where(inside))).first()["rmse"])
    assert trials[3].rmse == pytest.approx(sum(errors) / 3, rel=1e-9)


def test_candidates_share_stored_features_and_fit_as_they_would_alone(spark, sf001, monkeypatch):
    train = training_rows(read_listings(spark, sf001))
    candidates = [SMALL[0], ForestSettings(num_trees=2, max_depth=7)]
    alone = [rules(fit_forest_chain(train, c)) for c in candidates]
    stored, fit = [], RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, rows: stored.append(rows.storageLevel.useMemory) or fit(self, rows))
    assert [rules(c) for c in fit_forest_chains(train, candidates)] == alone
    assert stored == [True, True]


def test_a_fold_without_rows_is_left_out(spark, sf001):
    train = training_rows(read_listings(spark, sf001)).where(split_bucket() % 3 != 1)
    assert tuning.cross_validate(train, SMALL[:1])[0].rmse is not None
    only = tuning.cross_validate(train.where(split_bucket() % 3 == 0), SMALL[:1])
    assert (only[0].rows, only[0].rmse) == (0, None)


def test_ties_go_to_fewer_trees_then_less_depth():
    trials = [tuning.Trial(s, 9, e) for s, e in zip(SMALL, [None, 5.0, 5.0, 5.0], strict=True)]
    assert tuning.best_trial(trials[::-1]).settings == SMALL[1]
    assert tuning.best_trial([tuning.Trial(s, 0, None) for s in SMALL[::-1]]).settings == SMALL[0]


def test_validation_rows_never_change_the_choice(spark, sf001):
    lines = read_export_lines(spark, sf001)
    key = F.regexp_extract("line", "^([0-9]+),", 1)
    fewer = lines.withColumn("id", key).where((F.col("id") == "") | is_training() | (F.crc32(F.col("id").cast("binary")) % 2 == 0)).drop("id")
    every, some = (jobs.tune_forest_from_export(spark, part, new_run_dir(spark, "test-tuned"), SMALL) for part in (lines, fewer))
    assert every.trials == some.trials and every.best == some.best
    assert every.validation_rmse != some.validation_rmse
    saved = store.load_chain(spark, every.path)
    assert len(saved.chain.model.stages[-1].trees) == every.best.settings.num_trees and saved.input_types()


@pytest.fixture(scope="module")
def booked(spark, sf001):
    return read_requests(spark, sf001), spark.read.parquet(table_path(sf001, "bookings"))


def in_service(spark, sf001):
    """A new service whose model was fitted on the listing export."""
    service = store.ModelService(new_run_dir(spark, "test-service"))
    trained = jobs.train_forest_from_export(spark, read_export_lines(spark, sf001), new_run_dir(spark, "test-current"), SMALL[0])
    service.put(spark, trained.path)
    return service


def test_nothing_from_the_cutoff_on_changes_the_candidate(spark, sf001, booked):
    requests, bookings = booked
    service = in_service(spark, sf001)
    known = requests.where(F.col("received_at") < F.lit(CUTOFF).cast("timestamp"))
    # Made-up later outcomes: every price is changed a day after the cut-off.
    changed = bookings.unionByName(bookings.withColumn("recorded_at", F.lit("2026-03-23T00:00:00Z").cast("timestamp")).withColumn("booked_price", F.lit(1.0)))
    found = []
    for r, b in ((requests, bookings), (known, changed)):
        path = new_run_dir(spark, "test-candidate")
        compared = jobs.retrain_on_bookings(spark, service, r, b, CUTOFF, path, SMALL[3])
        found.append((rules(store.load_chain(spark, path).chain), compared[1].training_rows))
        assert compared[0].rows == compared[1].rows
    assert found[0] == found[1]
    # The second run had no later requests, so it changed nothing.
    assert (compared[0].rows, compared[0].rmse, compared[0].in_service, compared[1].in_service) == (0, None, True, False)


def test_a_candidate_replaces_the_model_in_service_only_if_it_errs_less(spark, sf001, booked):
    service = in_service(spark, sf001)
    before = service.current(spark)
    paths = [new_run_dir(spark, "test-candidate") for _ in range(2)]
    first, again = (jobs.retrain_on_bookings(spark, service, *booked, CUTOFF, path, SMALL[3]) for path in paths)
    assert first[1].rmse < first[0].rmse and first[1].in_service and not first[0].in_service
    # The same rows give the same forest: a tie, which the model in service wins.
    assert again[0].rmse == again[1].rmse and again[0].in_service and not again[1].in_service
    assert service.current(spark) == paths[0] and again[0].training_rows == first[1].training_rows
    assert store.load_chain(spark, before).chain.kind == "forest"


def test_latest_outcome_counts(spark):
    times = "timestamp'2026-03-0{} 00:00:00Z'"
    requests = spark.sql(f"SELECT * FROM VALUES (1L, {times.format(1)}), (2L, {times.format(1)}), (3L, {times.format(5)}) AS r(request_id, received_at)")
    rows = [(1, 2, "80D"), (1, 4, "90D"), (2, 2, "70D"), (2, 3, "CAST(null AS double)"), (3, 6, "60D"), (9, 2, "50D")]
    bookings = spark.sql("SELECT * FROM VALUES " + ", ".join(f"({i}L, {times.format(t)}, {p})" for i, t, p in rows) + " AS b(request_id, recorded_at, booked_price)")
    prices = lambda df: {r["request_id"]: r["booked_price"] for r in df.collect()}
    assert prices(tuning.booked_requests(requests, bookings)) == {1: 90.0, 3: 60.0}
    assert prices(tuning.booked_requests(requests, bookings, "2026-03-03T00:00:00Z")) == {1: 80.0, 2: 70.0}


def test_a_service_without_a_model_says_so(spark):
    service = store.ModelService(new_run_dir(spark, "test-service"))
    with pytest.raises(store.ModelNotFound, match=service.folder):
        service.current(spark)

