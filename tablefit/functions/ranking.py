"""Dense 1-based positions for a table of groups, computed without one big task.

Ranking with a window that has no partition would send every group to a single
task.  Instead the groups are sorted by a range-partitioned sort, so each task
holds one contiguous, ordered slice, and each row's position is

    (rows in all earlier slices) + (its position inside its slice).

The sorted slices are written once to the checkpoint folder together with each
row's slice number and in-slice position, so the slice sizes and the final
positions are read from the same rows.  The table of slice sizes has one row per
partition, a bound that does not grow with the data, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.session import checkpointed

_SLICE_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed order; give a
    complete ordering for repeatable positions.
    """
    sliced = checkpointed(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_seq") - F.shiftleft(F.col("_slice").cast(T.LongType()), _SLICE_BITS)
    return (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn(rank_col, (F.col("_offset") + within + F.lit(1)).cast(T.IntegerType()))
        .drop("_slice", "_seq", "_offset")
    )


def rank_by_size(
    groups: DataFrame,
    size: str,
    tie_break: list[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: position by ``size`` descending, then by ``tie_break``."""
    return rank_rows(groups, [F.col(size).desc(), *tie_break], rank_col)


def number_rows(top: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number the rows of an already bounded result (a top-k) 1, 2, ... in order.

    Only for results cut by a limit: the window has no partition.
    """
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
