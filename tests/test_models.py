"""Features, fitted chains, storage and held-out quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.functions.columns import is_training, split_bucket
from tablefit.operators import evaluate, features, models, prepare, store
from tablefit.operators.evaluate import as_array
from tablefit.plans import queries
from tablefit.schema import CATEGORICAL, CONTINUOUS, LISTING_SCHEMA, PREDICTION
from tablefit.session import new_run_dir
from tablefit.sources.tables import read_listings

NAN = float("nan")


def _rows(spark, rows):
    """Listings from partial dicts, other columns null (made-up rows)."""
    names = [f.name for f in LISTING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LISTING_SCHEMA)


def _complete_row(i, **over):
    base = {
        "id": str(i), "price": 100.0 + i, "bedrooms": float(i % 3), "bathrooms": 1.0 + (i % 2),
        "room_type": ["Entire home/apt", "Private room"][i % 2], "host_is_superhost": float(i % 2),
        "cancellation_policy": ["flexible", "strict", "moderate"][i % 3], "security_deposit": 100.0 * (i % 4),
        "cleaning_fee": 10.0 * (i % 5), "extra_people": 5.0 * (i % 3), "number_of_reviews": i % 7,
        "review_scores_rating": 80.0 + i % 20, "instant_bookable": float((i // 2) % 2),
    }
    base.update(over)
    return base


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    listings = read_listings(spark, sf01)
    complete = prepare.complete_cases(listings)
    train, validation = prepare.split(complete)
    return models.fit_forest_chain(train), train, validation


def test_split_is_keyed_and_ignores_partitioning(spark, sf01):
    listings = read_listings(spark, sf01).select("id")
    a = {r["id"]: r["t"] for r in listings.select("id", is_training().alias("t")).collect()}
    b = {r["id"]: r["t"] for r in listings.repartition(7).select("id", is_training().alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_split_bucket_is_md5_prefix(spark):
    import hashlib

    ids = ["1", "24726", "700000000000017327", "é"]
    got = {r["id"]: r["b"] for r in spark.createDataFrame([(i,) for i in ids], "id string").select("id", split_bucket().alias("b")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000


def test_complete_cases_keep_nan_and_ignore_unused_nulls(spark):
    df = _rows(spark, [_complete_row(1, name=None, state=None), _complete_row(2, cleaning_fee=None), _complete_row(3, price=NAN)])
    assert sorted(r["id"] for r in prepare.complete_cases(df).collect()) == ["1", "3"]


def test_assembler_refuses_nan_naming_the_column(spark):
    df = prepare.complete_cases(_rows(spark, [_complete_row(1, extra_people=NAN)]))
    with pytest.raises(Exception, match="extra_people"):
        features.continuous_array(df).collect()


def test_assembled_zeros_stay_zeros(spark):
    row = _complete_row(1, bathrooms=1.0, bedrooms=0.0, security_deposit=0.0, cleaning_fee=0.0,
                        extra_people=0.0, number_of_reviews=0, review_scores_rating=9.0)
    df = prepare.complete_cases(_rows(spark, [row]))
    out = features.continuous_assembler().transform(df).select(as_array("unscaled_continuous_features").alias("v")).first()["v"]
    assert out == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 9.0]


def test_scaler_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(2.0,), (8.0,), (5.0,)], "x double")
    from pyspark.ml.feature import VectorAssembler, StandardScaler

    v = VectorAssembler(inputCols=["x"], outputCol="u").transform(df)
    model = StandardScaler(inputCol="u", outputCol="s", withMean=False, withStd=True).fit(v)
    got = sorted(r["s"][0] for r in model.transform(v).select(as_array("s").alias("s")).collect())
    assert got == pytest.approx([2 / 3, 5 / 3, 8 / 3])


def test_vocabulary_order_by_count_then_label(spark):
    labels = ["A", "A", "B", "B", "B", "C", "C", "D"]
    df = spark.createDataFrame([(x, 0.0, "f", 1.0) for x in labels], "room_type string, host_is_superhost double, cancellation_policy string, instant_bookable double")
    vocab = features.learn_vocabularies(df)
    assert vocab["room_type"] == ["B", "A", "C", "D"]
    table = {r["label"]: r["index"] for r in features.vocabulary_table(df).where(F.col("column") == "room_type").collect()}
    assert table == {"B": 0, "A": 1, "C": 2, "D": 3}
    assert vocab["host_is_superhost"] == ["0.0"]


def test_unseen_label_gets_vocabulary_size_when_kept(spark):
    model = features.indexer_models({"room_type": ["B", "A"]}, "keep")[0]
    df = spark.createDataFrame([("A",), ("Z",)], "room_type string")
    got = {r["room_type"]: r["room_type_index"] for r in model.transform(df).collect()}
    assert got == {"A": 1.0, "Z": 2.0}


def test_number_labels_are_read_as_text_of_doubles(spark):
    model = features.indexer_models({"host_is_superhost": ["0.0", "1.0"]})[0]
    df = spark.createDataFrame([(1.0,), (0.0,)], "host_is_superhost double")
    assert sorted(r["host_is_superhost_index"] for r in model.transform(df).collect()) == [0.0, 1.0]


def test_no_training_rows_fails(spark):
    empty = prepare.complete_cases(_rows(spark, [_complete_row(1, price=None)]))
    with pytest.raises(ValueError, match="no training rows"):
        models.fit_forest_chain(empty)


def test_too_many_categories_for_the_bins_fails(spark):
    rows = [_complete_row(i, room_type=f"type {i % 40}") for i in range(400)]
    with pytest.raises(ValueError, match="room_type"):
        models.fit_forest_chain(prepare.complete_cases(_rows(spark, rows)))


def test_forest_predictions_stay_within_training_prices(spark, fitted):
    chain, train, validation = fitted
    lo, hi = train.agg(F.min("price"), F.max("price")).first()
    scored = chain.score(validation)
    plo, phi = scored.agg(F.min(PREDICTION), F.max(PREDICTION)).first()
    assert lo <= plo and phi <= hi


def test_forest_and_linear_beat_the_constant(spark, fitted):
    chain, train, validation = fitted
    linear = models.fit_linear_chain(train)
    mean = train.agg(F.avg("price")).first()[0]
    known = validation.where(chain.known_labels(validation))
    forest_rmse = evaluate.regression_metrics(chain.score(known)).first()["rmse"]
    linear_rmse = evaluate.regression_metrics(linear.score(known)).first()["rmse"]
    const_rmse = evaluate.regression_metrics(known.withColumn(PREDICTION, F.lit(mean))).first()["rmse"]
    assert forest_rmse < const_rmse and linear_rmse < const_rmse


def test_metrics_laws(spark, fitted):
    chain, _, validation = fitted
    m = evaluate.regression_metrics(chain.score(validation)).first()
    assert m["rmse"] >= m["mae"] >= 0 and m["r2"] <= 1


def test_linear_fit_equals_least_squares(spark, sf01):
    train = prepare.training_rows(read_listings(spark, sf01))
    chain = models.fit_linear_chain(train)
    terms = dict(models.linear_terms(chain))
    design = chain.model.transform(train).select(as_array("linear_features").alias("x"), "price").collect()
    x = np.array([r["x"] for r in design])
    y = np.array([r["price"] for r in design])
    x1 = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(x1, y, rcond=None)
    fitted_beta = np.array([terms["intercept"]] + [c for _, c in models.linear_terms(chain)[1:]])
    assert np.allclose(x1 @ beta, x1 @ fitted_beta, rtol=1e-6, atol=1e-4)
    assert abs(np.mean(y - x1 @ fitted_beta)) < 1e-6


def test_feature_importances_are_shares(spark, fitted):
    chain, _, _ = fitted
    imp = models.feature_importances(chain)
    assert len(imp) == 11 and min(imp) >= 0 and sum(imp) == pytest.approx(1.0)


def test_save_load_predicts_identically_and_refuses_overwrite(spark, fitted):
    chain, _, validation = fitted
    path = new_run_dir(spark, "test-model")
    store.save_chain(spark, chain, path)
    with pytest.raises(RuntimeError, match=path):
        store.save_chain(spark, chain, path)
    loaded = store.load_chain(spark, path)
    before = {r["id"]: r[PREDICTION] for r in chain.score(validation).select("id", PREDICTION).collect()}
    after = {r["id"]: r[PREDICTION] for r in loaded.chain.score(validation).select("id", PREDICTION).collect()}
    assert before == after
    assert loaded.chain.vocabularies == chain.vocabularies


def test_load_missing_model_names_the_path(spark):
    path = new_run_dir(spark, "never-saved")
    with pytest.raises(store.ModelNotFound, match=path):
        store.load_chain(spark, path)


def test_sample_requests_score_into_nineteen_columns(spark, fitted):
    chain, _, _ = fitted
    sample = spark.createDataFrame(queries.SAMPLE_REQUESTS, queries.REQUEST_INPUT_SCHEMA)
    scored = chain.model.transform(sample)
    assert len(scored.columns) == 19 and scored.columns[-1] == PREDICTION
    assert scored.where(F.col(PREDICTION).isNotNull()).count() == 2


def test_signature_refuses_mismatched_tables(spark):
    inputs = {"room_type": "string", "bedrooms": "double"}
    ok = spark.createDataFrame([("x", 1)], "room_type string, bedrooms int")
    assert store.bind_to_signature(ok, inputs).schema["bedrooms"].dataType.simpleString() == "double"
    with pytest.raises(store.SignatureMismatch, match="bedrooms"):
        store.bind_to_signature(ok.drop("bedrooms"), inputs)
    with pytest.raises(store.SignatureMismatch, match="room_type"):
        store.bind_to_signature(spark.createDataFrame([(1.0, 1)], "room_type double, bedrooms int"), inputs)


def test_signature_lists_inputs_and_outputs(spark, fitted):
    chain, _, _ = fitted
    rows = store.signature_rows(chain)
    outputs = [f for d, _, f, _ in rows if d == "output"]
    assert outputs == ["unscaled_continuous_features", "scaled_continuous_features", *[f"{c}_index" for c in CATEGORICAL], "features", PREDICTION]
    assert len([r for r in rows if r[0] == "input"]) == 11


def test_trees_have_bounded_depth(spark, fitted):
    chain, _, _ = fitted
    trees = models.forest_trees(chain)
    assert len(trees) == 20
    assert all(d <= 5 and (d == 0 or n >= 2 * d + 1) and leaves == (n + 1) // 2 for _, d, n, leaves in trees)


def test_continuous_order_is_slot_order():
    assert CONTINUOUS[0] == "bathrooms" and CONTINUOUS[-1] == "review_scores_rating"


def test_split_is_disjoint_and_complete(spark, sf01):
    complete = prepare.complete_cases(read_listings(spark, sf01))
    train, validation = prepare.split(complete)
    assert train.count() + validation.count() == complete.count()
    assert train.select("id").intersect(validation.select("id")).count() == 0


def test_fitted_values_ignore_validation_rows(spark):
    rows = [_complete_row(i) for i in range(300)]
    complete = prepare.complete_cases(_rows(spark, rows))
    train, validation = prepare.split(complete)
    # Extra made-up validation rows with values no training row has.
    import hashlib

    def validates(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000 >= 7000

    odd = [_complete_row(i, room_type="Castle", extra_people=1e6) for i in range(1000, 1200) if validates(i)]
    assert odd
    more = prepare.split(prepare.complete_cases(_rows(spark, rows + odd)))[0]
    a, b = models.fit_forest_chain(train), models.fit_forest_chain(more)
    assert a.vocabularies == b.vocabularies
    # Equal up to the order of floating-point sums across partitions.
    assert a.model.stages[1].std.toArray().tolist() == pytest.approx(b.model.stages[1].std.toArray().tolist(), rel=1e-12)


def test_scaler_gives_zero_for_constant_column_and_single_row(spark):
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    for values in ([(4.0,), (4.0,), (4.0,)], [(7.0,)]):
        df = VectorAssembler(inputCols=["x"], outputCol="u").transform(spark.createDataFrame(values, "x double"))
        model = StandardScaler(inputCol="u", outputCol="s", withMean=False, withStd=True).fit(df)
        assert {r["s"][0] for r in model.transform(df).select(as_array("s").alias("s")).collect()} == {0.0}


def test_unseen_label_fails_by_default(spark):
    model = features.indexer_models({"room_type": ["B", "A"]})[0]
    with pytest.raises(Exception, match="(?i)unseen|invalid"):
        model.transform(spark.createDataFrame([("Z",)], "room_type string")).collect()


def test_forest_predicts_the_mean_of_its_trees(spark, fitted):
    chain, _, validation = fitted
    forest = chain.model.stages[-1]
    rows = chain.score(validation).select("features", PREDICTION).limit(25).collect()
    for r in rows:
        mean = sum(tree.predict(r["features"]) for tree in forest.trees) / len(forest.trees)
        assert mean == pytest.approx(r[PREDICTION], rel=1e-12)


def test_forest_does_not_depend_on_how_its_rows_are_partitioned(spark, sf001):
    train = prepare.training_rows(read_listings(spark, sf001))
    few, many = (models.fit_forest_chain(train.repartition(n)) for n in (2, 7))
    # The first line of a description names the object.
    rules = [[t.toDebugString.split("\n", 1)[1] for t in chain.model.stages[-1].trees] for chain in (few, many)]
    assert rules[0] == rules[1]


def test_larger_training_sets_are_dealt_to_more_tasks(spark, sf001):
    train = prepare.training_rows(read_listings(spark, sf001))
    for per_part, parts in ((1_000_000, 16), (20, -(-train.count() // 20))):
        dealt, rows = models._dealt(train, models.ForestSettings(rows_per_part=per_part))
        assert (dealt.rdd.getNumPartitions(), rows) == (parts, train.count())
        dealt.unpersist()


def test_linear_model_fits_thousands_of_labels(spark):
    # Made-up listings: only the room type varies, so least squares gives each label's mean price.
    labels = spark.range(15_000).selectExpr("id % 5000 AS label", "id")
    price = ((F.col("label") * 37) % 400 + F.col("id") % 7 + 50.0).cast("double")
    fixed = {c: F.lit(1.0) for c in CONTINUOUS + CATEGORICAL}
    train = labels.select("id", *[v.alias(c) for c, v in fixed.items() if c != "room_type"], F.format_string("type %04d", "label").alias("room_type"), price.alias("price"))
    terms = dict(models.linear_terms(models.fit_linear_chain(train)))
    means = {r["room_type"]: r["m"] for r in train.groupBy("room_type").agg(F.avg("price").alias("m")).collect()}
    assert len([t for t in terms if t.startswith("room_type=")]) == 4999
    assert terms["intercept"] == pytest.approx(means["type 4999"], abs=0.01)
    assert max(abs(terms["intercept"] + terms[f"room_type={label}"] - m) for label, m in means.items() if label != "type 4999") < 0.01


def test_saved_stages_in_order(spark, sf001):
    rows = [tuple(r) for r in queries.save_model(spark, sf001).orderBy("position").collect()]
    continuous = ["bathrooms", "bedrooms", "security_deposit", "cleaning_fee", "extra_people", "number_of_reviews", "review_scores_rating"]
    flags = ["room_type", "host_is_superhost", "cancellation_policy", "instant_bookable"]
    assert rows == [
        (0, "assemble", continuous, "unscaled_continuous_features"),
        (1, "scale", ["unscaled_continuous_features"], "scaled_continuous_features"),
        *[(i, "index", [c], f"{c}_index") for i, c in enumerate(flags, 2)],
        (6, "assemble", [*[f"{c}_index" for c in flags], "scaled_continuous_features"], "features"),
        (7, "regress", ["features"], "price_prediction"),
    ]


def test_display_leaves_out_scored_rows_without_rooms(spark, sf001):
    scored = {(r["id"], r["price"], r[PREDICTION]) for r in queries.score_validation(spark, sf001).collect()}
    shown = queries.filter_scored(spark, sf001).collect()
    assert all(r["bedrooms"] > 0 and r["bathrooms"] > 0 for r in shown)
    kept = {(r["id"], r["price"], r[PREDICTION]) for r in shown}
    rooms = {r["id"] for r in read_listings(spark, sf001).where("bedrooms > 0 AND bathrooms > 0").collect()}
    assert kept < scored and all(r[0] not in rooms for r in scored - kept)


def test_held_out_reports_follow_from_the_scored_rows(spark, sf001):
    scored = [tuple(r) for r in queries.score_validation(spark, sf001).select("id", "price", PREDICTION).collect()]
    rmse = (sum((p - y) ** 2 for _, y, p in scored) / len(scored)) ** 0.5
    outliers = queries.residual_outliers(spark, sf001).collect()
    assert sorted((r["id"], r["residual"]) for r in outliers) == sorted((i, y - p) for i, y, p in scored if abs(y - p) > 3 * rmse)
    by_state = queries.validation_error_by_state(spark, sf001).collect()
    assert sum(r["n"] for r in by_state) == len(scored)
    assert sum(r["n"] * r["rmse"] ** 2 for r in by_state) == pytest.approx(len(scored) * rmse**2)
    compared = {r["model"]: r for r in queries.compare_regressors(spark, sf001).collect()}
    assert set(compared) == {"constant", "linear", "forest"} and {r["rows"] for r in compared.values()} == {len(scored)}
    assert compared["forest"]["rmse"] == pytest.approx(rmse)


def test_every_complete_listing_with_known_labels_gets_a_price(spark, sf001):
    complete = prepare.complete_cases(read_listings(spark, sf001))
    known = features.learn_vocabularies(prepare.split(complete)[0])
    expected = complete.where(" AND ".join(f"{c} IN ({', '.join(repr(v) for v in known[c])})" for c in ("room_type", "cancellation_policy")))
    assert queries.suggest_listing_prices(spark, sf001).where(F.col(PREDICTION) > 0).count() == expected.count()


def test_linear_model_takes_an_input_with_a_single_label(spark, sf001):
    train = prepare.training_rows(read_listings(spark, sf001)).withColumn("room_type", F.lit("Private room"))
    terms = [t for t, _ in models.linear_terms(models.fit_linear_chain(train))]
    assert terms[0] == "intercept" and not [t for t in terms if t.startswith("room_type")]


def test_declared_categories_are_the_vocabularys(spark, sf001):
    rows = prepare.complete_cases(read_listings(spark, sf001))
    vector = features.assemble_rows(rows, rows).schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [len(a["vals"]) for a in vector] == [len(v) for v in features.learn_vocabularies(rows).values()]


def test_r_squared_is_null_for_equal_prices(spark):
    scored = spark.createDataFrame([(80.0, 70.0), (80.0, 90.0)], "price double, price_prediction double")
    assert evaluate.regression_metrics(scored).first()["r2"] is None
