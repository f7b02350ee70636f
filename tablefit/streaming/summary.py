"""Keep the per-state price summary current while listing rows arrive.

A streaming aggregation keeps running count, sum and maximum per state in the
checkpointed state store; each micro-batch appends the complete, current
summary as that batch's committed snapshot (see
:mod:`tablefit.streaming.outputs`).  The latest snapshot is the answer, and a
restart resumes from the checkpoint without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.schema import LISTING_SCHEMA
from tablefit.streaming.outputs import BatchOutput
from tablefit.streaming.sources import file_stream

SUMMARY = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("avg_price", T.DecimalType(12, 2)),
        T.StructField("max_price", T.DoubleType()),
    ]
)


def summarise_listing_stream(
    spark: SparkSession,
    source: str,
    snapshots: str,
    checkpoint: str,
    key: str = "state",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every listing file under ``source`` and stop (available-now)."""
    stream = file_stream(spark, source, LISTING_SCHEMA, max_files_per_trigger)
    running = stream.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("_mean"),
        F.max("price").alias("max_price"),
    )

    output = BatchOutput(snapshots, SUMMARY)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select(
            F.col(key).alias("state"), "n", F.col("_mean").try_cast(T.DecimalType(12, 2)).alias("avg_price"), "max_price"
        )
        output.write(summary, batch_id)

    query = (
        running.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_summary(spark: SparkSession, snapshots: str) -> DataFrame:
    """The most recent complete summary the stream wrote."""
    return BatchOutput(snapshots, SUMMARY).latest(spark)
