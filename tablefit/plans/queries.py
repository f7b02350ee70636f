"""Every query of the library as a function of a session and a data folder.

A data folder holds the tables ``listings``, ``listing_csv`` and
``price_requests`` as Parquet.  Queries that write (models, sinks, stream
progress) write under a new folder inside the session's shared folder, see
:mod:`tablefit.session`, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.columns import has_rooms
from tablefit.operators import evaluate, features, models, prepare, profile, requests, store
from tablefit.operators.evaluate import as_array
from tablefit.operators.models import FEATURE_SOURCES, FittedChain
from tablefit.plans import jobs
from tablefit.schema import (
    FEATURES,
    INDEX_COLUMNS,
    KEY,
    LABEL,
    LISTING_SCHEMA,
    PREDICTION,
    REQUEST_INPUT_SCHEMA,
    SCALED,
)
from tablefit.session import new_run_dir, table_path
from tablefit.sources import csv_lines, ingest, merge, tables
from tablefit.streaming import scoring, summary

# Two sample requests for checking that a restored model scores as it did
# before it was saved, in request input order: bedrooms, bathrooms, room_type,
# host_is_superhost, cancellation_policy, security_deposit, cleaning_fee,
# extra_people, number_of_reviews, review_scores_rating, instant_bookable.
SAMPLE_REQUESTS = [
    (1.0, 1.0, "Private room", 0.0, "flexible", 0.0, 30.0, 100.0, 70.0, 94.0, 0.0),
    (0.0, 1.0, "Entire home/apt", 0.0, "flexible", 0.0, 0.0, 7.0, 60.0, 97.0, 0.0),
]

# What was known before this time trains a new model, what came after compares it.
RETRAIN_CUTOFF = "2026-03-22T00:00:00Z"


# -- sources ---------------------------------------------------------------


def _listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_listings(spark, sf_dir)


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_export_lines(spark, sf_dir)


def _requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_requests(spark, sf_dir)


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export lines parsed into typed listing rows keyed by file and line."""
    return csv_lines.parse_export_lines(_lines(spark, sf_dir)).rows()


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export lines that give no row, written to a quarantine table."""
    path = new_run_dir(spark, "csv-quarantine")
    csv_lines.parse_export_lines(_lines(spark, sf_dir)).rejects().write.parquet(path)
    return spark.read.parquet(path)


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per export file: header check, line ending and line counts by kind."""
    return csv_lines.header_report(_lines(spark, sf_dir))


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listings table bound to the declared 17-column schema."""
    return tables.conform(spark.read.parquet(table_path(sf_dir, "listings")), LISTING_SCHEMA)


def request_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored request delivery under the explicit scoring schema."""
    return tables.request_source(spark.read.parquet(table_path(sf_dir, "price_requests")))


def ingest_listing_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the export files into a listings table with a manifest; loading
    them a second time adds nothing."""
    root = new_run_dir(spark, "listing-store")
    store_paths = ingest.ListingStore(f"{root}/listings", f"{root}/quarantine", f"{root}/manifest")
    lines = _lines(spark, sf_dir)
    ingest.ingest_exports(spark, lines, store_paths)
    ingest.ingest_exports(spark, lines, store_paths)
    return store_paths.rows(spark)


def merge_listing_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current row of every listing after loading the export files in two
    loads, dealt by name, as files arrive out of order."""
    table = merge.CurrentListings(new_run_dir(spark, "current-listings"))
    for load in (0, 1):
        merge.merge_exports(spark, _lines(spark, sf_dir).where(F.crc32(F.col("file").cast("binary")) % 2 == load), table)
    return table.rows(spark)


# -- profiling ---------------------------------------------------------------


def profile_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the export and write every part; the per-state summary ranked by size."""
    folder = new_run_dir(spark, "export-profile")
    jobs.profile_export(_lines(spark, sf_dir)).write(folder)
    return spark.read.parquet(f"{folder}/summary")


def cast_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings with the two flag columns as booleans, in place."""
    return profile.cast_flags(_listings(spark, sf_dir))


def range_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings with a plausible price (50 to 750) and some bathrooms."""
    return profile.range_filter(_listings(spark, sf_dir))


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings rows before and after the profiling range filter."""
    return profile.row_counts(_listings(spark, sf_dir))


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of five columns over filtered listings."""
    return profile.describe_columns(_listings(spark, sf_dir))


def group_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state: rows, mean price as decimal(12,2) and highest price."""
    return profile.group_price_summary(_listings(spark, sf_dir))


def order_groups_by_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-state summary ranked by size, then state, null last."""
    return profile.order_groups_by_size(_listings(spark, sf_dir))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 20 filtered listings by id, then every other column."""
    return profile.preview_rows(_listings(spark, sf_dir))


def sql_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-state summary answered through SQL text over a session view."""
    return profile.sql_view_summary(_listings(spark, sf_dir), "listings")


def column_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, nulls and NaN values of every listings column."""
    return profile.column_null_counts(_listings(spark, sf_dir))


def category_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per value of each categorical column and of state."""
    return profile.category_frequencies(_listings(spark, sf_dir))


def state_price_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state over filtered listings: rows, mean, deviation, min and max price."""
    return profile.state_price_describe(_listings(spark, sf_dir))


def top_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten states with most listings rows."""
    return profile.top_states(_listings(spark, sf_dir))


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings per 50-dollar price bucket."""
    return profile.price_histogram(_listings(spark, sf_dir))


def distinct_listing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct listings row once."""
    return profile.distinct_listing_rows(_listings(spark, sf_dir))


def conflicting_listing_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids with more than one distinct row: copies, versions, price range."""
    return profile.conflicting_listing_ids(_listings(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile per state."""
    return profile.approx_price_quantiles(_listings(spark, sf_dir))


def approx_distinct_ids_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and an estimate of distinct ids per state."""
    return profile.approx_distinct_ids_by_state(_listings(spark, sf_dir))


def state_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State values stored in another spelling than their canonical form."""
    return profile.state_spelling_variants(_listings(spark, sf_dir))


def price_per_bedroom_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings whose exported price per bedroom disagrees with the price."""
    return profile.price_per_bedroom_mismatch(_listings(spark, sf_dir))


# -- preparation and features -------------------------------------------------


def select_model_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing id, the model's inputs in slot order and the price label."""
    return prepare.select_model_columns(_listings(spark, sf_dir))


def complete_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model columns of listings with no null model column."""
    return prepare.complete_cases(_listings(spark, sf_dir))


def train_validation_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete rows flagged by the keyed 70/30 split."""
    return prepare.train_validation_split(prepare.complete_cases(_listings(spark, sf_dir)))


def assemble_continuous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seven continuous inputs of each complete row as one array."""
    return features.continuous_array(prepare.complete_cases(_listings(spark, sf_dir)))


def _flagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.train_validation_split(prepare.complete_cases(_listings(spark, sf_dir)))


def scale_continuous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous inputs divided by their training deviation, all complete rows."""
    rows = _flagged(spark, sf_dir)
    scaled = features.scale_rows(rows.where("is_training"), rows)
    return scaled.select(KEY, "is_training", as_array(SCALED).alias(SCALED))


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category indexes by training frequency for all complete rows."""
    rows = _flagged(spark, sf_dir)
    return features.index_rows(rows.where("is_training"), rows).select(KEY, "is_training", *INDEX_COLUMNS)


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eleven-slot model input of all complete rows."""
    rows = _flagged(spark, sf_dir)
    assembled = features.assemble_rows(rows.where("is_training"), rows)
    return assembled.select(KEY, "is_training", as_array(FEATURES).alias(FEATURES))


def _training(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.training_rows(_listings(spark, sf_dir))


def scaler_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training deviation of each continuous slot."""
    return features.scaler_statistics(_training(spark, sf_dir))


def category_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each categorical input's training labels with index and count."""
    return features.vocabulary_table(_training(spark, sf_dir))


def linear_price_by_bedrooms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares line of price on bedrooms over training rows."""
    return _training(spark, sf_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.regr_slope(F.col(LABEL), F.col("bedrooms")).alias("slope"),
        F.regr_intercept(F.col(LABEL), F.col("bedrooms")).alias("intercept"),
    )


def constant_baseline_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out error of predicting the mean training price."""
    return prepare.constant_baseline(prepare.complete_cases(_listings(spark, sf_dir)))


# -- the forest chain ---------------------------------------------------------


def _fitted(spark: SparkSession, sf_dir: str):
    complete = prepare.complete_cases(_listings(spark, sf_dir))
    train, validation = prepare.split(complete)
    return models.fit_forest_chain(train), train, validation, complete


def fit_model_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fitted forest chain's predictions for its training rows."""
    chain, train, _, _ = _fitted(spark, sf_dir)
    return chain.model.transform(train).select(KEY, as_array(FEATURES).alias(FEATURES), LABEL, PREDICTION)


def random_forest_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Depth, node and leaf counts of each tree of the fitted forest."""
    chain, _, _, _ = _fitted(spark, sf_dir)
    return spark.createDataFrame(models.forest_trees(chain), "tree INT, depth INT, nodes INT, leaves INT")


def forest_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each feature slot's share of the forest's variance reduction."""
    chain, _, _, _ = _fitted(spark, sf_dir)
    rows = [(i, FEATURE_SOURCES[i], v) for i, v in enumerate(models.feature_importances(chain))]
    return spark.createDataFrame(rows, "position INT, feature STRING, importance DOUBLE")


def score_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out rows with known labels, with features and prediction."""
    chain, _, validation, _ = _fitted(spark, sf_dir)
    return chain.score(validation).select(KEY, as_array(FEATURES).alias(FEATURES), LABEL, PREDICTION)


def filter_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scored held-out rows with bedrooms and bathrooms, for display."""
    chain, _, validation, _ = _fitted(spark, sf_dir)
    return chain.score(validation).where(has_rooms()).select(KEY, "bedrooms", "bathrooms", LABEL, PREDICTION)


def validation_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The forest's held-out RMSE, MAE and R squared."""
    chain, _, validation, _ = _fitted(spark, sf_dir)
    return evaluate.regression_metrics(chain.score(validation))


def residual_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out listings priced far from the forest's prediction."""
    chain, _, validation, _ = _fitted(spark, sf_dir)
    return evaluate.residual_outliers(chain.score(validation).select(KEY, LABEL, PREDICTION))


def validation_error_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out error per state; the state comes along from the listings row."""
    complete = prepare.complete_cases(_listings(spark, sf_dir), extra=["state"])
    train, validation = prepare.split(complete)
    # A forest depends on every column of its training rows, so the state stays out.
    chain = models.fit_forest_chain(train.drop("state"))
    return evaluate.error_by_group(chain.score(validation), "state")


def suggest_listing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A suggested nightly price for every complete listing, written to a table."""
    chain, _, _, complete = _fitted(spark, sf_dir)
    path = new_run_dir(spark, "price-suggestions")
    chain.score(complete).select(KEY, LABEL, PREDICTION).write.parquet(path)
    return spark.read.parquet(path)


def linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coefficients of the least-squares price model."""
    chain = models.fit_linear_chain(prepare.training_rows(_listings(spark, sf_dir)))
    return spark.createDataFrame(models.linear_terms(chain), "term STRING, coefficient DOUBLE")


def compare_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constant mean, least squares and forest on the same held-out rows."""
    complete = prepare.complete_cases(_listings(spark, sf_dir))
    train, validation = prepare.split(complete)
    forest = models.fit_forest_chain(train)
    linear = models.fit_linear_chain(train)
    train_mean = train.agg(F.avg(LABEL)).first()[0]
    base_cols = validation.columns
    by_forest = forest.score(validation).select(*base_cols, F.col(PREDICTION).alias("_forest"))
    both = linear.model.transform(by_forest).select(
        LABEL, "_forest", F.col(PREDICTION).alias("_linear"), F.lit(train_mean).alias("_constant")
    )
    return evaluate.compare_predictions(
        both, {"constant": "_constant", "linear": "_linear", "forest": "_forest"}
    )


# -- saving, loading and scoring ------------------------------------------------


def _saved(spark: SparkSession, sf_dir: str) -> tuple[FittedChain, str]:
    chain, _, _, _ = _fitted(spark, sf_dir)
    path = new_run_dir(spark, "price-forest")
    store.save_chain(spark, chain, path)
    return chain, path


def model_signature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved model's input fields and appended columns, read from storage."""
    _, path = _saved(spark, sf_dir)
    return spark.read.parquet(f"{path}/{store.SIGNATURE}")


def save_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages of the saved forest chain, read back from storage."""
    _, path = _saved(spark, sf_dir)
    loaded = store.load_chain(spark, path)
    return spark.createDataFrame(
        store.stage_rows(loaded.chain.model), "position INT, stage STRING, inputs ARRAY<STRING>, output STRING"
    )


def load_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the two sample requests with the restored chain; they must equal
    the predictions of the chain before it was saved."""
    chain, path = _saved(spark, sf_dir)
    sample = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(SAMPLE_REQUESTS)],
        T.StructType([T.StructField("row", T.IntegerType())] + list(REQUEST_INPUT_SCHEMA.fields)),
    )
    before = {r["row"]: r[PREDICTION] for r in chain.model.transform(sample).select("row", PREDICTION).collect()}
    loaded = store.load_chain(spark, path)
    after = loaded.chain.model.transform(bind_and_keep(sample, loaded)).select("row", PREDICTION)
    for r in after.collect():
        if r[PREDICTION] != before[r["row"]]:
            raise AssertionError(f"restored model predicts {r[PREDICTION]} for row {r['row']}, not {before[r['row']]}")
    return after


def bind_and_keep(df: DataFrame, loaded: store.LoadedChain) -> DataFrame:
    return store.bind_to_signature(df, loaded.input_types())


def _loaded(spark: SparkSession, sf_dir: str) -> FittedChain:
    _, path = _saved(spark, sf_dir)
    return store.load_chain(spark, path).chain


def _scored_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    chain = _loaded(spark, sf_dir)
    deliveries = _requests(spark, sf_dir)
    rejects_path = new_run_dir(spark, "request-rejects")
    requests.request_rejects(deliveries, chain.vocabularies).write.parquet(rejects_path)
    return requests.score_requests(chain, deliveries)


def score_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every scorable request delivery scored; rejects written aside."""
    return _scored_requests(spark, sf_dir)


def extract_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One prediction per request, read by name and written to a table."""
    path = new_run_dir(spark, "request-predictions")
    requests.prediction_table(_scored_requests(spark, sf_dir)).write.parquet(path)
    return spark.read.parquet(path)


def request_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request deliveries the model cannot score, with reason and input."""
    vocabularies = features.learn_vocabularies(_training(spark, sf_dir))
    return requests.request_rejects(_requests(spark, sf_dir), vocabularies)


def distinct_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per request, from its earliest delivery."""
    return requests.distinct_requests(_requests(spark, sf_dir))


def request_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day sent: deliveries, requests, redeliveries and lateness."""
    return requests.request_lateness(_requests(spark, sf_dir))


def unseen_request_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request labels the model never saw, with how often they arrive."""
    vocabularies = features.learn_vocabularies(_training(spark, sf_dir))
    return requests.unseen_request_labels(_requests(spark, sf_dir), vocabularies)


def category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each label in training rows against requests."""
    return requests.category_drift(
        _training(spark, sf_dir), requests.distinct_requests(_requests(spark, sf_dir))
    )


def numeric_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and spread of each continuous input, training rows against requests."""
    return requests.numeric_drift(
        _training(spark, sf_dir), requests.distinct_requests(_requests(spark, sf_dir))
    )


# -- end-to-end jobs --------------------------------------------------------------


def train_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the forest from the export; held-out predictions."""
    trained = jobs.train_forest_from_export(spark, _lines(spark, sf_dir), new_run_dir(spark, "price-forest"))
    return trained.validation_scores


def train_linear_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the least-squares model from the export; held-out predictions."""
    trained = jobs.train_linear_from_export(spark, _lines(spark, sf_dir), new_run_dir(spark, "price-linear"))
    return trained.validation_scores


def tune_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each candidate forest's cross-validated error; the best one is refitted, saved and measured."""
    tuned = jobs.tune_forest_from_export(spark, _lines(spark, sf_dir), new_run_dir(spark, "tuned-forest"))
    rows = [
        (t.settings.num_trees, t.settings.max_depth, t.rows, t.rmse, t is tuned.best, tuned.validation_rmse if t is tuned.best else None)
        for t in tuned.trials
    ]
    return spark.createDataFrame(
        rows, "num_trees INT, max_depth INT, rows BIGINT, cv_rmse DOUBLE, chosen BOOLEAN, validation_rmse DOUBLE"
    )


def retrain_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The model in service against a candidate fitted on booked prices, on later requests."""
    service = store.ModelService(new_run_dir(spark, "model-service"))
    service.put(spark, jobs.train_forest_from_export(spark, _lines(spark, sf_dir), new_run_dir(spark, "price-forest")).path)
    bookings = spark.read.parquet(table_path(sf_dir, "bookings"))
    compared = jobs.retrain_on_bookings(
        spark, service, _requests(spark, sf_dir), bookings, RETRAIN_CUTOFF, new_run_dir(spark, "retrained-forest")
    )
    return spark.createDataFrame(
        [(c.model, c.training_rows, c.rows, c.rmse, c.mae, c.in_service) for c in compared],
        "model STRING, training_rows BIGINT, rows BIGINT, rmse DOUBLE, mae DOUBLE, in_service BOOLEAN",
    )


def score_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the forest from the export, then load it and score every
    distinct request, rejects to their own table."""
    trained = jobs.train_forest_from_export(spark, _lines(spark, sf_dir), new_run_dir(spark, "price-forest"))
    out = new_run_dir(spark, "scored-requests")
    result = jobs.score_saved_model(
        spark, trained.path, _requests(spark, sf_dir), f"{out}/predictions", f"{out}/rejects"
    )
    return result.predictions


def served_price_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day sent: how far the saved model's predictions are from the prices booked."""
    predictions = score_saved_model(spark, sf_dir)
    bookings = spark.read.parquet(table_path(sf_dir, "bookings"))
    return requests.served_price_error(predictions, _requests(spark, sf_dir), bookings)


# -- streams ----------------------------------------------------------------------


def score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request deliveries scored as a stream with no state across rows."""
    chain = _loaded(spark, sf_dir)
    out = new_run_dir(spark, "request-stream")
    scoring.score_request_stream(
        spark, chain, table_path(sf_dir, "price_requests"), f"{out}/predictions", f"{out}/rejects", f"{out}/progress"
    )
    return scoring.read_scored(spark, f"{out}/predictions")


def serve_price_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The price service: each request answered once as deliveries stream in."""
    trained = jobs.train_forest_from_export(spark, _lines(spark, sf_dir), new_run_dir(spark, "price-forest"))
    out = new_run_dir(spark, "price-service")
    scoring.serve_request_stream(
        spark,
        trained.path,
        table_path(sf_dir, "price_requests"),
        f"{out}/predictions",
        f"{out}/rejects",
        f"{out}/progress",
    )
    return scoring.read_served(spark, f"{out}/predictions")


def stream_group_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-state summary kept current over a stream of listings."""
    out = new_run_dir(spark, "state-summary")
    summary.summarise_listing_stream(spark, table_path(sf_dir, "listings"), f"{out}/snapshots", f"{out}/progress")
    return summary.latest_summary(spark, f"{out}/snapshots")

