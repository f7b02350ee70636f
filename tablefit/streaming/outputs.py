"""Append-only outputs of micro-batches, exactly once per batch.

A micro-batch may run more than once: a stream stopped after a batch wrote its
output but before the checkpoint recorded the batch runs it again on restart,
with the same input.  Nothing is overwritten or deleted.  Each attempt writes
its rows to a folder of its own, ``batch=<id>/attempt=<tag>``, and then appends
a commit record (batch, attempt) to ``_commits``.  Readers keep one committed
attempt per batch; attempts of one batch saw the same input and wrote the same
rows, so any of them is the batch's output.  An attempt that stopped before its
commit record is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
ATTEMPT = "attempt"
COMMITS = "_commits"
ARRIVAL = "received_at"
_COMMIT_SCHEMA = T.StructType(
    [T.StructField(BATCH, T.LongType(), False), T.StructField(ATTEMPT, T.StringType(), False)]
)


class BatchOutput:
    """An output folder that micro-batches append to exactly once each."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one attempt of a batch, then commit it."""
        # A letter first keeps the tag a string when folder names are parsed.
        attempt = "a" + uuid.uuid4().hex
        df.select(*self.schema.fieldNames()).write.parquet(
            f"{self.root}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        )
        df.sparkSession.createDataFrame([(batch_id, attempt)], _COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.root}/{COMMITS}")

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        # One attempt per batch; any committed one holds the batch's rows.
        return commits.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        """Rows of every committed batch (or of batches before ``before_batch``),
        or None when no batch has committed yet."""
        commits = self._commits(spark)
        if commits is None:
            return None
        full = T.StructType(
            list(self.schema.fields)
            + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        )
        rows = spark.read.schema(full).parquet(self.root)
        if before_batch is not None:
            rows = rows.where(F.col(BATCH) < F.lit(before_batch))
            commits = commits.where(F.col(BATCH) < F.lit(before_batch))
        return rows.join(commits, [BATCH, ATTEMPT], "left_semi").drop(BATCH, ATTEMPT)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Rows of every committed batch; an empty table before the first."""
        found = self.read(spark)
        return found if found is not None else spark.createDataFrame([], self.schema)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Rows of the last committed batch only (for outputs that restate
        their whole result every batch)."""
        commits = self._commits(spark)
        if commits is None:
            return spark.createDataFrame([], self.schema)
        last = commits.agg(F.max(BATCH)).first()[0]
        full = T.StructType(
            list(self.schema.fields)
            + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        )
        rows = spark.read.schema(full).parquet(self.root).where(F.col(BATCH) == F.lit(last))
        return rows.join(commits, [BATCH, ATTEMPT], "left_semi").drop(BATCH, ATTEMPT)


class DayIndex:
    """Keys decided by earlier micro-batches, filed by the day they were sent.

    Each attempt of a batch appends its keys under ``_data/batch=<id>/attempt=
    <tag>/sent_day=<day>`` and then a commit record under
    ``_commits/sent_day=<day>`` for every day it touched.  A reader lists only
    the commit records of the days it needs and reads the committed folders of
    those days by name, so its work grows with the batches of those days, not
    with the age of the stream.
    """

    def __init__(self, root: str, key: str = "request_id", key_type: T.DataType = T.LongType()):
        self.root = root.rstrip("/")
        self.key = key
        self.schema = T.StructType([T.StructField(key, key_type, False), T.StructField(ARRIVAL, T.TimestampType())])

    def write(self, keys: DataFrame, day: str, batch_id: int) -> None:
        """Record the keys a batch decided; ``day`` names a column of day text."""
        attempt = "a" + uuid.uuid4().hex
        tagged = keys.select(self.key, ARRIVAL, F.col(day).alias("sent_day"))
        # Few files per day, but a day that holds most of the batch is split over tasks.
        tagged.hint("rebalance", "sent_day").write.partitionBy("sent_day").parquet(
            f"{self.root}/_data/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        )
        days = [r["sent_day"] for r in tagged.select("sent_day").distinct().collect()]
        # One commit record per day touched, all in one write.
        records = keys.sparkSession.createDataFrame(
            [(batch_id, attempt, d) for d in days],
            T.StructType(list(_COMMIT_SCHEMA.fields) + [T.StructField("sent_day", T.StringType(), False)]),
        )
        records.coalesce(1).write.mode("append").partitionBy("sent_day").parquet(f"{self.root}/{COMMITS}")

    def decided(self, spark: SparkSession, days: list[str], before_batch: int) -> DataFrame | None:
        """Keys and arrivals committed by batches before ``before_batch`` on the given days."""
        found = None
        for d in days:
            try:
                commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}/sent_day={d}")
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            chosen = commits.where(F.col(BATCH) < F.lit(before_batch)).groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
            paths = [
                f"{self.root}/_data/{BATCH}={r[BATCH]}/{ATTEMPT}={r[ATTEMPT]}/sent_day={d}" for r in chosen.collect()
            ]
            if not paths:
                continue
            keys = spark.read.schema(self.schema).parquet(*paths)
            found = keys if found is None else found.unionByName(keys)
        return found


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp as ``yyyy-MM-dd`` text, whatever the
    session's time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast(T.IntegerType())
    return F.date_from_unix_date(days).cast(T.StringType())
