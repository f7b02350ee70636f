"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import bisect
import math

from tablefit.plans import queries

from compare import duckdb_rows


def test_distinct_ids_within_five_percent(spark, sf01):
    got = {r["state"]: (r["rows"], r["approx_ids"]) for r in queries.approx_distinct_ids_by_state(spark, sf01).collect()}
    _, exact = duckdb_rows(sf01, "SELECT state, count(*), count(DISTINCT id) FROM listings GROUP BY state")
    assert len(got) == len(exact)
    for state, rows, ids in exact:
        n, approx = got[state]
        assert n == rows and approx <= rows
        assert abs(approx - ids) <= 0.05 * ids


def test_price_quantiles_within_rank_error(spark, sf01):
    got = {r["state"]: r for r in queries.approx_price_quantiles(spark, sf01).collect()}
    _, prices = duckdb_rows(
        sf01,
        "SELECT state, list(price ORDER BY price) FROM listings "
        "WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY state",
    )
    sorted_by_state = {s: p for s, p in prices}
    for state, r in got.items():
        values = sorted_by_state.get(state, [])
        assert r["n"] == len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            if not values:
                assert v is None
                continue
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{v} is not a price of {state}"
            target = q * len(values)
            nearest = min(abs(pos - target) for pos in (lo, hi, min(max(math.floor(target), lo), hi)))
            assert nearest <= 0.01 * len(values) + 1
