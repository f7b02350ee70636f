"""Profile a listings table: counts, descriptions, group summaries, repeats.

Every function takes a DataFrame and returns one; nothing is collected.  Group
summaries are single hash aggregations with map-side partial aggregation, so a
state holding a third of all rows is combined inside each map task before the
shuffle and never lands whole in one task.  Sketch aggregates (quantiles,
distinct counts) keep a bounded summary per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.columns import finite, flag, plausible_listing, usable_number
from tablefit.functions.ranking import number_rows, rank_by_size
from tablefit.schema import FLAG_COLUMNS

DESCRIBED = ["price", "bedrooms", "bathrooms", "number_of_reviews", "cleaning_fee"]
PROFILED_CATEGORIES = ["room_type", "host_is_superhost", "cancellation_policy", "instant_bookable", "state"]
PRICE_BUCKET = 50.0


def cast_flags(listings: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Replace the flag columns by booleans in place, keeping column order."""
    return listings.select(*[flag(c).alias(c) if c in flags else F.col(c) for c in listings.columns])


def range_filter(listings: DataFrame) -> DataFrame:
    """Rows with a plausible price and some bathrooms; pushed into the scan."""
    return listings.where(plausible_listing())


def row_counts(listings: DataFrame) -> DataFrame:
    """Rows before and after the range filter, in one pass."""
    return listings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(plausible_listing()).alias("filtered_rows"),
    )


def _unpivot_one_row(stats: DataFrame, items: list[tuple[str, dict[str, Column]]], position: str, start: int) -> DataFrame:
    """Turn a one-row aggregate into one row per item, JVM-side."""
    structs = [
        F.struct(F.lit(name).alias("column"), F.lit(i + start).alias(position), *[c.alias(k) for k, c in cols.items()])
        for i, (name, cols) in enumerate(items)
    ]
    return stats.select(F.inline(F.array(*structs)))


def describe_columns(listings: DataFrame, columns: list[str] = DESCRIBED) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, after the filter.

    The numeric counterpart of ``DataFrame.describe``: one aggregation pass,
    results as numbers rather than text.
    """
    kept = range_filter(listings)
    aggs = []
    for c in columns:
        v = F.col(c).cast(T.DoubleType())
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    stats = kept.agg(*aggs)
    items = [
        (c, {k: F.col(f"{c}__{k}") for k in ("count", "mean", "stddev", "min", "max")})
        for c in columns
    ]
    return _unpivot_one_row(stats, items, "position", 1)


def group_price_summary(listings: DataFrame, key: str = "state", value: str = "price") -> DataFrame:
    """Per group: rows, mean price as decimal(12,2) and highest price.

    ``n`` counts every row of the group; the mean and maximum skip null prices.
    The mean is rounded half up and is null when it is not finite or does not
    fit; a NaN price makes the maximum NaN, as NaN sorts above all numbers.
    """
    return listings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).try_cast(T.DecimalType(12, 2)).alias("avg_price"),
        F.max(value).alias("max_price"),
    )


def order_groups_by_size(listings: DataFrame, key: str = "state") -> DataFrame:
    """The group summary with ``rank``: by size descending, then key, null last."""
    summary = group_price_summary(listings, key)
    return rank_by_size(summary, "n", [F.col(key).asc_nulls_last()]).select(
        key, "n", "avg_price", "max_price", "rank"
    )


def preview_rows(listings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` filtered rows by id, ties broken by every other column.

    A top-k: each task keeps its best ``n`` rows and only those are merged.
    """
    order = [F.col(c).asc_nulls_first() for c in listings.columns]
    top = range_filter(listings).orderBy(*order).limit(n)
    return number_rows(top, order).select("position", *listings.columns)


def column_null_counts(listings: DataFrame) -> DataFrame:
    """Rows, nulls and NaN values per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in listings.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"{f.name}__nans"))
        else:
            aggs.append(F.lit(0).cast(T.LongType()).alias(f"{f.name}__nans"))
    stats = listings.agg(*aggs)
    items = [
        (f.name, {"rows": F.col("_rows"), "nulls": F.col(f"{f.name}__nulls"), "nans": F.col(f"{f.name}__nans")})
        for f in listings.schema.fields
    ]
    return _unpivot_one_row(stats, items, "position", 1)


def category_frequencies(listings: DataFrame, columns: list[str] = PROFILED_CATEGORIES) -> DataFrame:
    """Rows per value of each column; values as text, doubles as ``0.0``.

    The columns are stacked into (column, value) pairs and counted in one
    aggregation, one scan for all of them.
    """
    types = {f.name: f.dataType for f in listings.schema.fields}
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                (F.col(c) if isinstance(types[c], T.StringType) else F.col(c).cast(T.StringType())).alias("value"),
            )
            for c in columns
        ]
    )
    return (
        listings.select(F.inline(pairs))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def state_price_describe(listings: DataFrame, key: str = "state") -> DataFrame:
    """Per group of filtered rows: rows, mean, sample deviation, min, max price."""
    return range_filter(listings).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("stddev"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )


def top_states(listings: DataFrame, k: int = 10, key: str = "state") -> DataFrame:
    """The ``k`` groups with most rows, null key left out, ranked 1 to ``k``."""
    counts = listings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(key).asc()]
    return number_rows(counts.orderBy(*order).limit(k), order, "rank").select("rank", key, "n")


def price_histogram(listings: DataFrame, width: float = PRICE_BUCKET) -> DataFrame:
    """Rows per price bucket of ``width`` dollars; non-finite prices left out."""
    steps = F.col("price") / F.lit(width)
    # Doubles from 2 ** 53 on are whole already, and may not fit a long.
    whole = F.when(F.abs(steps) < F.lit(2.0**53), F.floor(steps).cast(T.DoubleType())).otherwise(steps)
    bucket = whole * F.lit(width)
    return (
        listings.where(finite("price"))
        .groupBy(bucket.alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_listing_rows(listings: DataFrame) -> DataFrame:
    """Each distinct row once; null matches null and NaN matches NaN."""
    return listings.distinct()


def conflicting_listing_ids(listings: DataFrame, key: str = "id") -> DataFrame:
    """Ids with at least two distinct rows: copies, versions and price range.

    Few ids repeat, so a count per id first leaves only the rows of repeated ids
    to be compared.  Those collapse into versions, then versions into ids; each
    step combines before its shuffle, so a hot id never arrives whole in one task.
    """
    repeated = listings.groupBy(F.col(key).alias("_repeated")).count().where("count > 1")
    rows = listings.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")
    versions = rows.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("versions") >= 2)
    )


def approx_price_quantiles(
    listings: DataFrame,
    key: str = "state",
    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate price quantiles per group, with the exact count they cover.

    Each group keeps a Greenwald-Khanna sketch whose rank error is at most
    ``n / accuracy`` (a tenth of the 1% a report needs), in memory that grows
    with ``accuracy``, not with the group; returned values are prices of the group.  Null and NaN
    prices are left out; a group without prices gets null quantiles.
    """
    price = F.when(usable_number("price"), F.col("price"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    sketch = F.percentile_approx(price, list(quantiles), accuracy)
    return (
        listings.groupBy(key)
        .agg(F.count(price).alias("n"), sketch.alias("_q"))
        .select(key, "n", *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(names)])
    )


def approx_distinct_ids_by_state(
    listings: DataFrame, key: str = "state", id_col: str = "id", rsd: float = 0.01
) -> DataFrame:
    """Rows and an estimate of distinct ids per group (HyperLogLog++).

    The relative standard deviation ``rsd`` of 1% keeps the estimate well
    inside 5%; it is capped at the exact row count.
    """
    return (
        listings.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(id_col, rsd).alias("_ids"))
        .select(key, "rows", F.least(F.col("_ids"), F.col("rows")).alias("approx_ids"))
    )


def summary_sql(view: str, key: str = "state", value: str = "price") -> str:
    """Spark SQL text of the group price summary over a registered view."""
    return (
        f"SELECT `{key}`, count(*) AS n, "
        f"try_cast(avg(`{value}`) AS DECIMAL(12, 2)) AS avg_price, "
        f"max(`{value}`) AS max_price FROM `{view}` GROUP BY `{key}`"
    )


def sql_view_summary(listings: DataFrame, view: str = "listings") -> DataFrame:
    """Register the table as a session view and summarise it through SQL text."""
    listings.createOrReplaceTempView(view)
    return listings.sparkSession.sql(summary_sql(view))



def state_spelling_variants(listings: DataFrame, key: str = "state") -> DataFrame:
    """States stored in another spelling than their trimmed upper-case form.

    One row per stored value that differs from its canonical form (such as
    ``ca`` or ``CA `` for ``CA``): the canonical form, the variant, its rows,
    and whether the canonical form is a two-letter code.  Such variants split a
    state's rows across groups of the per-state summary.
    """
    canonical = F.upper(F.trim(F.col(key)))
    return (
        listings.where(F.col(key).isNotNull() & (F.col(key) != canonical))
        .groupBy(canonical.alias("canonical"), F.col(key).alias("variant"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("canonical", "variant", "n", F.col("canonical").rlike(r"\A[A-Z]{2}\z").alias("is_code"))
    )


def price_per_bedroom_mismatch(listings: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose exported price per bedroom disagrees with price / bedrooms.

    Checked where price and bedrooms are finite and bedrooms is above 0; the
    export writes Infinity or NaN for studios, which are not checked.  A
    difference above ``tolerance`` dollars is reported with the expected value.
    """
    expected = F.col("price") / F.col("bedrooms")
    checked = listings.where(finite("price") & finite("bedrooms") & (F.col("bedrooms") > 0))
    gap = F.abs(F.col("price_per_bedroom") - expected)
    return checked.where(F.col("price_per_bedroom").isNull() | F.isnan("price_per_bedroom") | (gap > F.lit(tolerance))).select(
        "id", "price", "bedrooms", "price_per_bedroom", expected.alias("expected")
    )
