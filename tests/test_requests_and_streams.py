"""Request handling, stream scoring with restarts, and idempotent ingestion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablefit.operators import models, prepare, requests
from tablefit.schema import LISTING_SCHEMA, PREDICTION, REQUEST_SCHEMA
from tablefit.session import new_run_dir
from tablefit.sources import ingest
from tablefit.sources.tables import read_export_lines, read_listings, read_requests
from tablefit.streaming import scoring, summary
from tablefit.operators.profile import group_price_summary
from tablefit.operators.store import save_chain

NAN = float("nan")
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _request(rid, received_min, **over):
    """A made-up delivery of a price request."""
    base = dict(
        request_id=rid, listing_id=None, sent_at=T0, received_at=T0 + dt.timedelta(minutes=received_min),
        bedrooms=1.0, bathrooms=1.0, room_type="Private room", host_is_superhost=0.0,
        cancellation_policy="flexible", security_deposit=0.0, cleaning_fee=30.0, extra_people=10.0,
        number_of_reviews=5.0, review_scores_rating=90.0, instant_bookable=0.0,
    )
    base.update(over)
    return tuple(base[f.name] for f in REQUEST_SCHEMA.fields)


@pytest.fixture(scope="module")
def chain(spark, sf01):
    return models.fit_forest_chain(prepare.training_rows(read_listings(spark, sf01)))


def test_distinct_requests_take_the_earliest_delivery(spark):
    df = spark.createDataFrame([_request(1, 5), _request(1, 2), _request(1, 2), _request(2, 1)], REQUEST_SCHEMA)
    got = {r["request_id"]: r["received_at"] for r in requests.distinct_requests(df).collect()}
    assert got == {1: T0 + dt.timedelta(minutes=2), 2: T0 + dt.timedelta(minutes=1)}
    assert requests.distinct_requests(df).columns == df.columns


def test_assessing_names_reason_and_first_failing_input(spark):
    vocab = {"room_type": ["Private room"], "host_is_superhost": ["0.0", "1.0"],
             "cancellation_policy": ["flexible"], "instant_bookable": ["0.0"]}
    df = spark.createDataFrame([
        _request(1, 0),
        _request(2, 0, bathrooms=None, room_type="Tiny house"),
        _request(3, 0, cleaning_fee=NAN),
        _request(4, 0, room_type="private room", host_is_superhost=2.0),
        _request(5, 0, cancellation_policy=""),
    ], REQUEST_SCHEMA)
    got = {r["request_id"]: (r["reason"], r["column"]) for r in requests.request_rejects(df, vocab).collect()}
    assert got == {2: ("missing", "bathrooms"), 3: ("missing", "cleaning_fee"),
                   4: ("unseen", "room_type"), 5: ("unseen", "cancellation_policy")}
    assert [r["request_id"] for r in requests.scorable(df, vocab).collect()] == [1]


def test_a_request_delivered_twice_gets_one_prediction(spark, chain):
    deliveries = spark.createDataFrame([_request(1, 5), _request(1, 2), _request(2, 1, bedrooms=4.0), _request(3, 1, bedrooms=None)], REQUEST_SCHEMA)
    scored = requests.score_requests(chain, deliveries)
    assert scored.count() == 3
    # The prediction is found by name, wherever it stands.
    table = requests.prediction_table(scored.select(PREDICTION, *[c for c in scored.columns if c != PREDICTION]))
    assert table.columns == ["request_id", PREDICTION]
    assert {r["request_id"]: r[PREDICTION] for r in table.collect()} == {r["request_id"]: r[PREDICTION] for r in scored.collect()}
    assert table.count() == 2


def test_stream_scoring_equals_batch_across_a_restart(spark, sf01, chain):
    deliveries = read_requests(spark, sf01)
    root = new_run_dir(spark, "test-stream")
    landing = f"{root}/landing"
    # First run sees the first half of the files, the second run all of them.
    ordered = deliveries.orderBy("received_at", "request_id").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], REQUEST_SCHEMA).repartition(3).write.parquet(f"{landing}/a")
    scoring.score_request_stream(spark, chain, landing, f"{root}/out", f"{root}/rej", f"{root}/cp", 1)
    spark.createDataFrame(ordered[half:], REQUEST_SCHEMA).repartition(3).write.parquet(f"{landing}/b")
    scoring.score_request_stream(spark, chain, landing, f"{root}/out", f"{root}/rej", f"{root}/cp", 1)
    streamed = sorted((r["request_id"], r["received_at"], r[PREDICTION]) for r in scoring.read_scored(spark, f"{root}/out").collect())
    batch = sorted((r["request_id"], r["received_at"], r[PREDICTION]) for r in requests.score_requests(chain, deliveries).collect())
    assert streamed == batch
    rejected = scoring.read_scored_rejects(spark, f"{root}/rej").count()
    assert rejected + len(streamed) == len(ordered)


def test_served_stream_answers_each_request_once_from_its_earliest_delivery(spark, sf01, chain):
    deliveries = read_requests(spark, sf01)
    root = new_run_dir(spark, "test-serve")
    model_path = f"{root}/model"
    save_chain(spark, chain, model_path)
    landing = f"{root}/landing"
    ordered = deliveries.orderBy("received_at", "request_id").collect()
    third = len(ordered) // 3
    for i, chunk in enumerate([ordered[:third], ordered[third:2 * third], ordered[2 * third:]]):
        spark.createDataFrame(chunk, REQUEST_SCHEMA).repartition(2).write.parquet(f"{landing}/p{i}")
        scoring.serve_request_stream(spark, model_path, landing, f"{root}/out", f"{root}/rej", f"{root}/cp", 2)
    served = scoring.read_served(spark, f"{root}/out")
    assert served.count() == served.select("request_id").distinct().count()
    firsts = requests.distinct_requests(deliveries)
    expected = requests.score_requests(chain, firsts).join(firsts.select("request_id", "sent_at"), "request_id")
    want = sorted((r["request_id"], r["sent_at"], r["received_at"], r[PREDICTION]) for r in expected.collect())
    got = sorted((r["request_id"], r["sent_at"], r["received_at"], r[PREDICTION]) for r in served.collect())
    assert got == want
    decided = served.count() + scoring.read_served_rejects(spark, f"{root}/rej").count()
    assert decided == firsts.count()


def test_stream_summary_equals_batch_across_a_restart(spark, sf01):
    listings = read_listings(spark, sf01)
    root = new_run_dir(spark, "test-summary")
    rows = listings.collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], LISTING_SCHEMA).repartition(2).write.parquet(f"{root}/in/a")
    summary.summarise_listing_stream(spark, f"{root}/in", f"{root}/snap", f"{root}/cp", max_files_per_trigger=1)
    spark.createDataFrame(rows[half:], LISTING_SCHEMA).repartition(2).write.parquet(f"{root}/in/b")
    summary.summarise_listing_stream(spark, f"{root}/in", f"{root}/snap", f"{root}/cp", max_files_per_trigger=1)
    got = {r["state"]: (r["n"], r["avg_price"], r["max_price"]) for r in summary.latest_summary(spark, f"{root}/snap").collect()}
    want = {r["state"]: (r["n"], r["avg_price"], r["max_price"]) for r in group_price_summary(listings).collect()}
    assert got == want


def test_ingest_is_idempotent_and_order_free(spark, sf01):
    lines = read_export_lines(spark, sf01)
    files = sorted(r["file"] for r in lines.select("file").distinct().collect())
    root = new_run_dir(spark, "test-ingest")
    one = ingest.ListingStore(f"{root}/1/t", f"{root}/1/q", f"{root}/1/m")
    assert ingest.ingest_exports(spark, lines, one) is not None
    assert ingest.ingest_exports(spark, lines, one) is None
    two = ingest.ListingStore(f"{root}/2/t", f"{root}/2/q", f"{root}/2/m")
    for f in reversed(files):
        ingest.ingest_exports(spark, lines.where(F.col("file") == f), two)
    ingest.ingest_exports(spark, lines, two)
    a = sorted(tuple(r) for r in one.rows(spark).collect())
    b = sorted(tuple(r) for r in two.rows(spark).select(*one.rows(spark).columns).collect())
    assert a == b and len(a) > 0
    assert one.rejects(spark).count() == two.rejects(spark).count() > 0


def test_ingest_stopped_before_commit_leaves_nothing_visible(spark, sf01):
    lines = read_export_lines(spark, sf01)
    root = new_run_dir(spark, "test-ingest-stop")
    paths = ingest.ListingStore(f"{root}/t", f"{root}/q", f"{root}/m")
    # A load that wrote its rows but stopped before its manifest entry.
    from tablefit.sources.csv_lines import parse_export_lines

    parse_export_lines(lines).rows().withColumn(ingest.LOAD, F.lit("stopped")).write.partitionBy(ingest.LOAD).parquet(paths.table)
    assert paths.rows(spark) is None
    ingest.ingest_exports(spark, lines, paths)
    assert paths.rows(spark).count() == parse_export_lines(lines).rows().count()


def test_loads_that_overlap_count_each_file_once(spark, sf001, monkeypatch):
    root = new_run_dir(spark, "test-ingest")
    store = ingest.ListingStore(f"{root}/t", f"{root}/q", f"{root}/m")
    lines = read_export_lines(spark, sf001)
    ingest.ingest_exports(spark, lines, store)
    with monkeypatch.context() as patched:  # a second load that started before the first one ended
        patched.setattr(ingest.ListingStore, "loaded_files", lambda *_: None)
        ingest.ingest_exports(spark, lines, store)
    assert store.loaded_files(spark).count() == 2 * lines.select("file").distinct().count()
    assert store.rows(spark).exceptAll(ingest.parse_export_lines(lines).rows()).count() == 0
    assert store.rows(spark).count() == ingest.parse_export_lines(lines).rows().count()


def test_request_lateness_per_day(spark):
    df = spark.createDataFrame([
        _request(1, 1), _request(1, 1), _request(2, 90), _request(3, 60 * 50), _request(3, 60 * 51),
    ], REQUEST_SCHEMA)
    r = requests.request_lateness(df).first()
    assert (r["deliveries"], r["requests"], r["redeliveries"], r["late_deliveries"]) == (5, 3, 2, 3)
    assert r["max_delay_hours"] == pytest.approx(51.0)


def test_batch_output_reads_one_committed_attempt_per_batch(spark):
    from pyspark.sql import types as T

    from tablefit.streaming.outputs import BatchOutput

    schema = T.StructType([T.StructField("k", T.LongType())])
    out = BatchOutput(new_run_dir(spark, "test-batch-output"), schema)
    assert out.read(spark) is None
    out.write(spark.createDataFrame([(1,), (2,)], schema), 0)
    # The same batch run again after a stop, with the same input.
    out.write(spark.createDataFrame([(1,), (2,)], schema), 0)
    out.write(spark.createDataFrame([(3,)], schema), 1)
    # An attempt that stopped before its commit record is never read.
    spark.createDataFrame([(9,)], schema).write.parquet(f"{out.root}/batch=2/attempt=astopped")
    assert sorted(r["k"] for r in out.read_all(spark).collect()) == [1, 2, 3]
    assert sorted(r["k"] for r in out.read(spark, 1).collect()) == [1, 2]
    assert [r["k"] for r in out.latest(spark).collect()] == [3]


def test_price_service_predicts_as_batch_scoring(spark, sf01):
    from tablefit.plans import queries

    batch = {r["request_id"]: r[PREDICTION] for r in queries.score_saved_model(spark, sf01).collect()}
    served = {r["request_id"]: r[PREDICTION] for r in queries.serve_price_stream(spark, sf01).collect()}
    assert served == batch and len(batch) > 0


def test_day_index_reads_only_committed_earlier_batches_of_the_days_asked(spark):
    from tablefit.streaming.outputs import DayIndex

    index = DayIndex(new_run_dir(spark, "test-day-index"))
    def rows(pairs):
        return spark.createDataFrame(pairs, "request_id long, day string").withColumn("received_at", F.lit("2026-03-03").cast("timestamp"))

    index.write(rows([(1, "2026-03-01"), (2, "2026-03-02")]), "day", 0)
    # The same batch run again after a stop.
    index.write(rows([(1, "2026-03-01"), (2, "2026-03-02")]), "day", 0)
    index.write(rows([(3, "2026-03-02")]), "day", 1)
    # An attempt that stopped before its commit records is never read.
    rows([(9, "2026-03-02")]).withColumnRenamed("day", "sent_day").write.partitionBy("sent_day").parquet(
        f"{index.root}/_data/batch=2/attempt=astopped"
    )
    def got(days, before):
        return sorted(r["request_id"] for r in index.decided(spark, days, before).collect())

    assert got(["2026-03-02"], 1) == [2]
    assert got(["2026-03-02"], 3) == [2, 3]
    assert got(["2026-03-01", "2026-03-02"], 2) == [1, 2, 3]
    assert index.decided(spark, ["2026-03-05"], 9) is None


def test_service_takes_the_earliest_delivery_whatever_the_order_of_files(spark, sf001, scratch):
    # Made-up deliveries: the second file holds the earlier delivery of request 1.
    model = f"{scratch}/model"
    save_chain(spark, models.fit_forest_chain(prepare.training_rows(read_listings(spark, sf001))), model)
    one = read_requests(spark, sf001).where("room_type = 'Private room' AND cancellation_policy = 'flexible'").na.drop().limit(1)
    sent = one.withColumn("request_id", F.lit(1).cast("long")).withColumn("sent_at", F.lit("2026-03-01 00:00:00").cast("timestamp"))
    for minute in (9, 2):
        sent.withColumn("received_at", F.lit(f"2026-03-01 00:0{minute}:00").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        scoring.serve_request_stream(spark, model, f"{scratch}/in", f"{scratch}/out", f"{scratch}/rejects", f"{scratch}/progress", 1)
    answers = scoring.read_served(spark, f"{scratch}/out").select("request_id", F.minute("received_at").alias("minute")).collect()
    assert [tuple(r) for r in answers] == [(1, 2)]


def test_price_error_uses_each_requests_latest_outcome(spark):
    # Made-up predictions and bookings: request 2 was cancelled, request 4 never asked for.
    predictions = spark.createDataFrame([(1, 100.0), (2, 90.0), (3, 50.0)], "request_id long, price_prediction double")
    asked = spark.createDataFrame([(i, "2026-03-01 10:00:00") for i in (1, 2, 3, 3)], "request_id long, at string").selectExpr(
        "request_id", "CAST(at AS timestamp) AS sent_at", "CAST(at AS timestamp) AS received_at"
    )
    booked = spark.createDataFrame(
        [(1, 1, 70.0), (1, 2, 110.0), (1, 2, 110.0), (2, 1, 80.0), (2, 2, None), (3, 1, 80.0), (4, 1, 10.0)],
        "request_id long, recorded_at int, booked_price double",
    )
    (row,) = requests.served_price_error(predictions, asked, booked).collect()
    assert (row["rows"], row["mae"]) == (2, 20.0)
    assert row["rmse"] == pytest.approx((500.0) ** 0.5) and row["r2"] == pytest.approx(1 - 1000 / 450)
