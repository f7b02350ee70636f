"""Held-out error of fitted chains.

Metrics are one global aggregation each (partial per task, merged once); the
squared-deviation sum behind R squared comes from Spark's stable variance
aggregate rather than a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.schema import LABEL, PREDICTION


def _error_aggregates(label: str, prediction: str, suffix: str = "") -> list:
    err = F.col(prediction) - F.col(label)
    return [
        F.count(F.lit(1)).alias(f"rows{suffix}"),
        F.sqrt(F.avg(err * err)).alias(f"rmse{suffix}"),
        F.avg(F.abs(err)).alias(f"mae{suffix}"),
        F.sum(err * err).alias(f"_sse{suffix}"),
        F.var_pop(F.col(label)).alias(f"_var{suffix}"),
    ]


def _r2(suffix: str = ""):
    """Null where all labels are equal, as nothing is left to explain."""
    sst = F.col(f"_var{suffix}") * F.col(f"rows{suffix}")
    return (F.lit(1.0) - F.try_divide(F.col(f"_sse{suffix}"), sst)).alias(f"r2{suffix}")


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: rows, RMSE, MAE and R squared of ``prediction`` against ``label``."""
    stats = scored.agg(*_error_aggregates(label, prediction))
    return stats.select("rows", "rmse", "mae", _r2())


def metrics_by_group(scored: DataFrame, key: str, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group: rows, RMSE, MAE and R squared within the group."""
    return scored.groupBy(key).agg(*_error_aggregates(label, prediction)).select(key, "rows", "rmse", "mae", _r2())


def error_by_group(scored: DataFrame, key: str, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group: scored rows, RMSE and MAE."""
    err = F.col(prediction) - F.col(label)
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def residual_outliers(
    scored: DataFrame, key: str = "id", factor: float = 3.0, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Rows whose absolute residual exceeds ``factor`` times the RMSE.

    The RMSE is one scalar from a global aggregation; the filter is then a
    narrow pass over the scored rows.
    """
    rmse = scored.agg(F.sqrt(F.avg((F.col(prediction) - F.col(label)) ** 2))).first()[0]
    residual = F.col(label) - F.col(prediction)
    out = scored.select(key, label, prediction, residual.alias("residual"))
    if rmse is None:
        return out.where(F.lit(False))
    return out.where(F.abs(F.col("residual")) > F.lit(factor * rmse))


def compare_predictions(
    scored: DataFrame, predictions: dict[str, str], label: str = LABEL
) -> DataFrame:
    """One row per model over the same rows, from one aggregation pass.

    ``predictions`` maps a model's name to its prediction column.
    """
    aggs = []
    for i, col in enumerate(predictions.values()):
        aggs += _error_aggregates(label, col, f"_{i}")
    stats = scored.agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                F.col(f"rows_{i}").alias("rows"),
                F.col(f"rmse_{i}").alias("rmse"),
                F.col(f"mae_{i}").alias("mae"),
                _r2(f"_{i}").alias("r2"),
            )
            for i, name in enumerate(predictions)
        ]
    )
    return stats.select(F.inline(items))


def as_array(vector_col: str) -> F.Column:
    """An ML vector column as ARRAY<DOUBLE>, zeros kept whatever the storage form."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(vector_col), "float64").cast(T.ArrayType(T.DoubleType()))
