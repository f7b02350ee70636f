"""Intermediate tables that hot keys can be joined with."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablefit.session import new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Unlike a checkpoint or an aggregate, the copy forgets how its rows were
    partitioned.  A join with it shuffles both sides (or broadcasts a small copy),
    which is what lets adaptive execution split the rows of a hot key over tasks.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
