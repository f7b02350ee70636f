"""Prepare listing rows for the price model: project, drop incomplete rows, split.

The split is keyed rather than random: a row trains when a hash of its id falls
in the first 70% of 10,000 buckets.  It is a plain column expression, so it
needs no sort or shuffle, repeats across runs and partitionings, and keeps
every copy of an id on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.functions.columns import SPLIT_SEED, TRAIN_SHARE, all_present, is_training
from tablefit.schema import CATEGORICAL, CONTINUOUS, KEY, LABEL


def select_model_columns(
    listings: DataFrame,
    key: str = KEY,
    continuous: list[str] = CONTINUOUS,
    categorical: list[str] = CATEGORICAL,
    label: str = LABEL,
    extra: list[str] = (),
) -> DataFrame:
    """Key, continuous inputs in slot order, categorical inputs, the label, then
    any ``extra`` columns a report needs to carry along."""
    return listings.select(key, *continuous, *categorical, label, *extra)


def complete_cases(
    listings: DataFrame,
    key: str = KEY,
    continuous: list[str] = CONTINUOUS,
    categorical: list[str] = CATEGORICAL,
    label: str = LABEL,
    extra: list[str] = (),
) -> DataFrame:
    """Model columns of the rows with no null among the model columns.

    NaN is not null and passes; the feature assembler refuses it later.  The
    null tests are pushed into the Parquet scan.
    """
    model_cols = [*continuous, *categorical, label]
    return select_model_columns(listings, key, continuous, categorical, label, extra).where(
        all_present(model_cols)
    )


def train_validation_split(
    complete: DataFrame, key: str = KEY, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE
) -> DataFrame:
    """Every row with ``is_training`` from the keyed hash split."""
    return complete.withColumn("is_training", is_training(key, seed, share))


def split(
    complete: DataFrame, key: str = KEY, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE
) -> tuple[DataFrame, DataFrame]:
    """(training rows, validation rows) of the keyed split; disjoint and complete."""
    flag = is_training(key, seed, share)
    return complete.where(flag), complete.where(~flag)


def training_rows(listings: DataFrame) -> DataFrame:
    """Complete listing rows on the training side of the split."""
    return split(complete_cases(listings))[0]


def constant_baseline(complete: DataFrame, label: str = LABEL) -> DataFrame:
    """Held-out error of always predicting the mean training label.

    One pass: the mean squared error against a constant m equals the variance
    of the validation labels plus the squared gap between their mean and m,
    and Spark's variance aggregate is numerically stable and mergeable.
    """
    flagged = train_validation_split(complete)
    train_label = F.when(F.col("is_training"), F.col(label))
    valid_label = F.when(~F.col("is_training"), F.col(label))
    stats = flagged.agg(
        F.count_if(F.col("is_training")).alias("train_rows"),
        F.count_if(~F.col("is_training")).alias("validation_rows"),
        F.avg(train_label).alias("train_mean"),
        F.avg(valid_label).alias("_v_mean"),
        F.var_pop(valid_label).alias("_v_var"),
    )
    gap = F.col("_v_mean") - F.col("train_mean")
    return stats.select(
        "train_rows",
        "validation_rows",
        "train_mean",
        F.sqrt(F.col("_v_var") + gap * gap).alias("rmse"),
    )
