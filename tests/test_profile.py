"""Profiling rules on small made-up listings."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablefit.functions.ranking import rank_by_size
from tablefit.operators import profile
from tablefit.schema import LISTING_SCHEMA
from tablefit.sources.tables import SchemaMismatch, conform

NAN = float("nan")


def _listings(spark, rows):
    """Listings from partial dicts; missing columns are null (made-up rows)."""
    names = [f.name for f in LISTING_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, LISTING_SCHEMA)


def test_flags_become_booleans_in_place(spark):
    df = _listings(spark, [
        {"id": "1", "host_is_superhost": 0.0, "instant_bookable": 2.5},
        {"id": "2", "host_is_superhost": NAN, "instant_bookable": None},
    ])
    out = profile.cast_flags(df)
    assert out.columns == df.columns
    got = {r["id"]: (r["host_is_superhost"], r["instant_bookable"]) for r in out.collect()}
    assert got == {"1": (False, True), "2": (True, None)}


def test_range_filter_bounds_and_nan(spark):
    df = _listings(spark, [
        {"id": "a", "price": 49.0, "bathrooms": 1.0},
        {"id": "b", "price": 50.0, "bathrooms": 1.0},
        {"id": "c", "price": 750.0, "bathrooms": 1.0},
        {"id": "d", "price": 751.0, "bathrooms": 1.0},
        {"id": "e", "price": NAN, "bathrooms": 1.0},
        {"id": "f", "price": 100.0, "bathrooms": NAN},
        {"id": "g", "price": 100.0, "bathrooms": 0.0},
        {"id": "h", "price": None, "bathrooms": 1.0},
    ])
    kept = sorted(r["id"] for r in profile.range_filter(df).collect())
    assert kept == ["b", "c", "f"]
    counts = profile.row_counts(df).first()
    assert (counts["total_rows"], counts["filtered_rows"]) == (8, 3)


def test_describe_counts_skip_nulls_and_use_sample_deviation(spark):
    df = _listings(spark, [{"id": str(i), "price": 100.0, "bathrooms": 1.0, "bedrooms": b} for i, b in enumerate([2.0, 8.0, 5.0, None])])
    rows = {r["column"]: r for r in profile.describe_columns(df).collect()}
    b = rows["bedrooms"]
    assert (b["count"], b["mean"], b["stddev"], b["min"], b["max"], b["position"]) == (3, 5.0, 3.0, 2.0, 8.0, 2)
    assert rows["cleaning_fee"]["count"] == 0 and rows["cleaning_fee"]["mean"] is None


def test_describe_with_no_rows(spark):
    df = _listings(spark, [{"id": "1", "price": 10.0, "bathrooms": 1.0}])
    rows = profile.describe_columns(df).collect()
    assert len(rows) == 5
    assert all(r["count"] == 0 and r["mean"] is None and r["max"] is None for r in rows)


def test_describe_nan_poisons_mean_and_is_largest(spark):
    df = _listings(spark, [{"id": "1", "price": 100.0, "bathrooms": 1.0, "bedrooms": NAN},
                           {"id": "2", "price": 100.0, "bathrooms": 1.0, "bedrooms": 3.0}])
    b = {r["column"]: r for r in profile.describe_columns(df).collect()}["bedrooms"]
    assert math.isnan(b["mean"]) and math.isnan(b["max"]) and b["min"] == 3.0


def test_group_summary_rounding_nulls_and_overflow(spark):
    df = _listings(spark, [
        {"id": "1", "state": "A", "price": 1.005},
        {"id": "2", "state": "B", "price": 0.125},
        {"id": "3", "state": "C", "price": 1e11},
        {"id": "4", "state": "D", "price": NAN},
        {"id": "5", "state": None, "price": 10.0},
        {"id": "6", "state": None, "price": None},
        {"id": "7", "state": "E", "price": None},
    ])
    got = {r["state"]: (r["n"], r["avg_price"], r["max_price"]) for r in profile.group_price_summary(df).collect()}
    assert got["A"][1] == Decimal("1.01")
    assert got["B"][1] == Decimal("0.13")
    assert got["C"][1] is None and got["C"][2] == 1e11
    assert got["D"][1] is None and math.isnan(got["D"][2])
    assert got[None] == (2, Decimal("10.00"), 10.0)
    assert got["E"] == (1, None, None)


def test_rank_by_size_matches_brute_force(spark):
    from pyspark.sql import Window

    rows = [(s, n) for s, n in [("b", 3), ("a", 3), ("c", 1), (None, 3), ("d", 5), ("e", 1), ("f", 2)]]
    groups = spark.createDataFrame(rows, "state string, n long")
    ranked = {r["state"]: r["rank"] for r in rank_by_size(groups, "n", [F.col("state").asc_nulls_last()]).collect()}
    w = Window.orderBy(F.col("n").desc(), F.col("state").asc_nulls_last())
    brute = {r["state"]: r["r"] for r in groups.select("state", F.row_number().over(w).alias("r")).collect()}
    assert ranked == brute


def test_order_groups_by_size_ties_and_null_last(spark):
    df = _listings(spark, [{"id": str(i), "state": s} for i, s in enumerate(["b", "a", None, "b", "a", None, "c"])])
    got = [(r["rank"], r["state"]) for r in profile.order_groups_by_size(df).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, None), (4, "c")]


def test_preview_orders_by_id_then_rows_and_keeps_repeats(spark):
    base = {"price": 100.0, "bathrooms": 1.0}
    df = _listings(spark, [{**base, "id": "2"}, {**base, "id": "10"}, {**base, "id": "1", "name": "b"},
                           {**base, "id": "1", "name": None}, {**base, "id": "1", "name": None}])
    rows = profile.preview_rows(df, 4).collect()
    assert [(r["position"], r["id"], r["name"]) for r in rows] == [(1, "1", None), (2, "1", None), (3, "1", "b"), (4, "10", None)]


def test_null_and_nan_counts(spark):
    df = _listings(spark, [{"id": "1", "price": NAN}, {"id": "2", "price": float("inf")}, {"id": "3"}])
    got = {r["column"]: (r["position"], r["rows"], r["nulls"], r["nans"]) for r in profile.column_null_counts(df).collect()}
    assert got["price"] == (3, 3, 1, 1)
    assert got["id"] == (1, 3, 0, 0)
    assert got["name"][2] == 3 and got["number_of_reviews"][3] == 0


def test_category_frequencies_text_of_doubles(spark):
    df = _listings(spark, [{"id": "1", "host_is_superhost": 1.0, "room_type": "Private room"},
                           {"id": "2", "host_is_superhost": 0.0, "room_type": "private room"},
                           {"id": "3", "host_is_superhost": None, "room_type": "Private room"}])
    got = {(r["column"], r["value"]): r["n"] for r in profile.category_frequencies(df).collect()}
    assert got[("host_is_superhost", "1.0")] == 1 and got[("host_is_superhost", None)] == 1
    assert got[("room_type", "Private room")] == 2 and got[("room_type", "private room")] == 1


def test_histogram_skips_non_finite(spark):
    df = _listings(spark, [{"id": str(i), "price": p} for i, p in enumerate([0.0, 49.9, 50.0, 120.0, NAN, float("inf"), None])])
    got = {r["bucket_low"]: r["n"] for r in profile.price_histogram(df).collect()}
    assert got == {0.0: 2, 50.0: 1, 100.0: 1}


def test_distinct_rows_and_conflicts(spark):
    a = {"id": "1", "price": 100.0, "square_feet": NAN}
    df = _listings(spark, [a, a, {**a, "price": 120.0}, {"id": "2", "price": 5.0}, {"id": "2", "price": 5.0}])
    assert profile.distinct_listing_rows(df).count() == 3
    got = [tuple(r) for r in profile.conflicting_listing_ids(df).collect()]
    assert got == [("1", 3, 2, 100.0, 120.0)]


def test_top_states_leaves_out_null(spark):
    df = _listings(spark, [{"id": str(i), "state": s} for i, s in enumerate(["x", None, None, None, "y", "y"])])
    assert [tuple(r) for r in profile.top_states(df, 10).collect()] == [(1, "y", 2), (2, "x", 1)]


def test_conform_refuses_missing_and_lossy_columns(spark):
    df = _listings(spark, [{"id": "1"}])
    with pytest.raises(SchemaMismatch, match="square_feet"):
        conform(df.drop("square_feet"), LISTING_SCHEMA)
    with pytest.raises(SchemaMismatch, match="number_of_reviews"):
        conform(df.withColumn("number_of_reviews", F.lit(2.5)), LISTING_SCHEMA)
    with pytest.raises(SchemaMismatch, match="price"):
        conform(df.withColumn("price", F.lit("85")), LISTING_SCHEMA)
    widened = conform(df.withColumn("price", F.lit(85)).withColumn("extra", F.lit(1)), LISTING_SCHEMA)
    assert widened.columns == [f.name for f in LISTING_SCHEMA.fields]
    assert widened.schema["price"].dataType.simpleString() == "double"


def test_approx_quantiles_within_rank_error(spark):
    prices = [float(p) for p in range(1, 2001)] + [NAN, None]
    df = _listings(spark, [{"id": str(i), "state": "S", "price": p} for i, p in enumerate(prices)])
    r = profile.approx_price_quantiles(df).first()
    assert r["n"] == 2000
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
        assert abs(r[name] - q * 2000) <= 0.01 * 2000 + 1


def test_approx_distinct_within_five_percent(spark):
    rows = [{"id": str(i % 3000), "state": "S"} for i in range(6000)] + [{"id": "x", "state": None}]
    got = {r["state"]: (r["rows"], r["approx_ids"]) for r in profile.approx_distinct_ids_by_state(_listings(spark, rows)).collect()}
    assert got[None] == (1, 1)
    assert got["S"][0] == 6000 and abs(got["S"][1] - 3000) <= 150


def test_state_spelling_variants(spark):
    df = _listings(spark, [{"id": str(i), "state": s} for i, s in enumerate(["CA", "ca", "CA ", "ca", "California", None, "NY"])])
    got = {(r["canonical"], r["variant"]): (r["n"], r["is_code"]) for r in profile.state_spelling_variants(df).collect()}
    assert got == {("CA", "ca"): (2, True), ("CA", "CA "): (1, True), ("CALIFORNIA", "California"): (1, False)}


def test_price_per_bedroom_mismatch(spark):
    df = _listings(spark, [
        {"id": "ok", "price": 100.0, "bedrooms": 3.0, "price_per_bedroom": 33.333333333333336},
        {"id": "off", "price": 100.0, "bedrooms": 2.0, "price_per_bedroom": 45.0},
        {"id": "studio", "price": 100.0, "bedrooms": 0.0, "price_per_bedroom": float("inf")},
        {"id": "lost", "price": 100.0, "bedrooms": 2.0, "price_per_bedroom": None},
    ])
    got = {r["id"]: r["expected"] for r in profile.price_per_bedroom_mismatch(df).collect()}
    assert got == {"off": 50.0, "lost": 50.0}


def test_rank_rows_over_many_slices_and_ties(spark):
    from tablefit.functions.ranking import rank_rows

    # Made-up groups: many share a size, spread over several partitions.
    rows = [(f"s{i:04d}", (i % 7) + (1000 if i == 5 else 0)) for i in range(2000)]
    groups = spark.createDataFrame(rows, "state string, n long").repartition(6)
    ranked = {r["state"]: r["rank"] for r in rank_rows(groups, [F.col("n").desc(), F.col("state")]).collect()}
    expected = {s: i + 1 for i, (s, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert ranked == expected
