"""Price requests: one row per request, what cannot be scored, scoring, drift.

A delivery cannot be scored when an input is null or NaN (``missing``) or a
categorical label is outside the training vocabulary (``unseen``).  Those go to
a reject output with the first failing input instead of failing the job.
Vocabularies are the chain's fitted parameters, checked for width when they
were learned, so the label test is an in-set expression evaluated in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.columns import finite, label_text
from tablefit.operators.evaluate import as_array, metrics_by_group
from tablefit.operators.features import labels_of
from tablefit.operators.models import FittedChain
from tablefit.operators.store import bind_to_signature, input_kinds
from tablefit.schema import (
    CATEGORICAL,
    CONTINUOUS,
    FEATURES,
    INDEX_COLUMNS,
    PREDICTION,
    REQUEST_INPUTS,
)

BOOKED = "booked_price"
MISSING = "missing"
UNSEEN = "unseen"


def distinct_requests(requests: DataFrame, key: str = "request_id", arrival: str = "received_at") -> DataFrame:
    """One row per request, taken from its earliest delivery.

    The minimum of a struct led by the arrival time picks the earliest
    delivery; it is a mergeable aggregate, so copies are combined in each task
    before the shuffle and a much-repeated request never gathers in one task.
    """
    others = [c for c in requests.columns if c not in (key, arrival)]
    earliest = F.min(F.struct(F.col(arrival), *[F.col(c) for c in others])).alias("_first")
    return requests.groupBy(key).agg(earliest).select(
        *[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in requests.columns]
    )


def _checks(df: DataFrame, vocabularies: dict[str, list[str]], inputs: list[str]):
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = []
    for c in inputs:
        test = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            test = test | F.isnan(F.col(c))
        missing.append((c, test))
    unseen = [
        (c, ~F.coalesce(label_text(F.col(c), types[c]).isin(vocabularies[c]), F.lit(False)))
        for c in inputs
        if c in vocabularies
    ]
    return missing, unseen


def assess_requests(
    requests: DataFrame, vocabularies: dict[str, list[str]], inputs: list[str] = REQUEST_INPUTS
) -> DataFrame:
    """Every delivery with ``reason`` and ``column``; both null when scorable."""
    missing, unseen = _checks(requests, vocabularies, inputs)
    first_missing = F.coalesce(*[F.when(t, F.lit(c)) for c, t in missing])
    first_unseen = F.coalesce(*[F.when(t, F.lit(c)) for c, t in unseen])
    reason = F.when(first_missing.isNotNull(), F.lit(MISSING)).when(first_unseen.isNotNull(), F.lit(UNSEEN))
    column = F.when(first_missing.isNotNull(), first_missing).otherwise(first_unseen)
    return requests.select("*", reason.alias("reason"), column.alias("column"))


def request_rejects(
    requests: DataFrame, vocabularies: dict[str, list[str]], inputs: list[str] = REQUEST_INPUTS
) -> DataFrame:
    """Deliveries that cannot be scored: id, arrival, reason and first failing input."""
    assessed = assess_requests(requests, vocabularies, inputs)
    return assessed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason", "column")


def scorable(requests: DataFrame, vocabularies: dict[str, list[str]], inputs: list[str] = REQUEST_INPUTS) -> DataFrame:
    """Deliveries with every input present and every label known."""
    assessed = assess_requests(requests, vocabularies, inputs)
    return assessed.where(F.col("reason").isNull()).drop("reason", "column")


def score_requests(chain: FittedChain, requests: DataFrame) -> DataFrame:
    """Scorable deliveries with their indexes, features and prediction.

    The table is checked against the chain's inputs first.
    """
    bound = bind_to_signature(requests, input_kinds(chain))
    scored = chain.model.transform(scorable(bound, chain.vocabularies))
    return scored.select(
        "request_id",
        "received_at",
        *INDEX_COLUMNS,
        as_array(FEATURES).alias(FEATURES),
        PREDICTION,
    )


def prediction_table(scored: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request with its prediction, read by column name."""
    return scored.groupBy(key).agg(F.min(F.col(PREDICTION)).alias(PREDICTION))


def unseen_request_labels(requests: DataFrame, vocabularies: dict[str, list[str]]) -> DataFrame:
    """Request labels outside the vocabularies: deliveries and distinct requests.

    Known labels are dropped by an in-set test inside the scan's tasks, so only
    the few unknown ones are shuffled.
    """
    labels = {c: label_text(F.col(c), requests.schema[c].dataType) for c in vocabularies}
    unseen = [
        F.when(~labels[c].isin(known), F.struct(F.lit(c).alias("column"), labels[c].alias("label")))
        for c, known in vocabularies.items()
    ]
    outside = requests.select("request_id", F.inline(F.array_compact(F.array(*unseen))))
    return outside.groupBy("column", "label").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("request_id").alias("requests"),
    )


def served_price_error(predictions: DataFrame, requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per UTC day sent: error of the predictions against the prices finally booked.

    A request's outcome is its latest booking record; requests without one, not
    booked in the end or booked at a price that isn't finite do not count.
    """
    outcomes = bookings.groupBy("request_id").agg(F.max_by("booked_price", "recorded_at").alias(BOOKED)).where(finite(BOOKED))
    sent = requests.groupBy("request_id").agg(F.min_by("sent_at", "received_at").alias("sent_at"))
    micros = F.floor(F.unix_micros("sent_at") / F.lit(86_400_000_000)).cast(T.IntegerType())
    compared = predictions.join(outcomes, "request_id").join(sent, "request_id").withColumn("day", F.date_from_unix_date(micros))
    return metrics_by_group(compared, "day", BOOKED, PREDICTION)


def label_shares(df: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """(column, label, share): each label's fraction of the column's non-null values."""
    counts = labels_of(df, categorical).where(F.col("label").isNotNull()).groupBy("column", "label").count()
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "column").select(
        "column", "label", (F.col("count") / F.col("_total")).alias("share")
    )


def category_drift(train: DataFrame, requests: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """Training share against request share per label, 0 where a side lacks it."""
    left = label_shares(train, categorical).withColumnRenamed("share", "train_share")
    right = label_shares(requests, categorical).withColumnRenamed("share", "request_share")
    return left.join(right, ["column", "label"], "full_outer").select(
        "column",
        "label",
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        F.coalesce("request_share", F.lit(0.0)).alias("request_share"),
    )


def numeric_drift(train: DataFrame, requests: DataFrame, continuous: list[str] = CONTINUOUS) -> DataFrame:
    """Mean and sample deviation per continuous input, training against requests."""

    def stats(df: DataFrame, side: str, usable_only: bool) -> DataFrame:
        aggs = []
        for c in continuous:
            v = F.col(c).cast(T.DoubleType())
            if usable_only:
                v = F.when(~F.isnan(v), v)
            aggs += [
                F.count(v).alias(f"{c}__n"),
                F.avg(v).alias(f"{c}__mean"),
                F.stddev_samp(v).alias(f"{c}__sd"),
            ]
        row = df.agg(*aggs)
        items = F.array(
            *[
                F.struct(
                    F.lit(i).alias("_slot"),
                    F.lit(c).alias("column"),
                    F.col(f"{c}__n").alias(f"{side}_rows"),
                    F.col(f"{c}__mean").alias(f"{side}_mean"),
                    F.col(f"{c}__sd").alias(f"{side}_stddev"),
                )
                for i, c in enumerate(continuous)
            ]
        )
        return row.select(F.inline(items))

    left = stats(train, "train", False).drop("train_rows")
    right = stats(requests, "request", True).drop("_slot")
    return left.join(right, "column").orderBy("_slot").select(
        "column", "train_mean", "train_stddev", "request_rows", "request_mean", "request_stddev"
    )



def request_lateness(requests: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per day sent (UTC, whatever the session's time zone): deliveries, requests, redeliveries,
    late deliveries and the longest delay in hours.

    A delivery is late when it arrives more than ``late_after_hours`` after it
    was sent.  The longest delay bounds how long a stream must wait for
    stragglers; the redeliveries are what it must drop.
    """
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(3_600_000_000.0)
    return (
        requests.groupBy(F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / F.lit(86_400_000_000))).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("request_id").alias("requests"),
            F.count_if(delay_hours > F.lit(late_after_hours)).alias("late_deliveries"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
        .select("day", "deliveries", "requests", (F.col("deliveries") - F.col("requests")).alias("redeliveries"),
                "late_deliveries", "max_delay_hours")
    )
