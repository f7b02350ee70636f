"""Where jobs keep what they write: models, sinks, stream progress.

On a cluster that folder must be shared by every executor, so it comes from
the session's ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder and sets it, so that
    ``DataFrame.checkpoint`` works too; a cluster session without it is refused.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tablefit-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A path that no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/tablefit/{purpose}-{uuid.uuid4().hex}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of a stored table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    For a result that a plan reads twice: both reads then see the same rows and
    the source is not computed again, and the written copy survives the loss of
    an executor.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
