"""Score price requests as they arrive, with Structured Streaming.

Both jobs read new request files under an explicit schema and process each
micro-batch with ``foreachBatch``.  A batch appends its predictions and rejects
as one committed attempt (see :mod:`tablefit.streaming.outputs`); the checkpoint
records which batches finished.  A restart therefore resumes at the first
unfinished batch and ends with every delivery written exactly once, and nothing
written before is overwritten or deleted.

* :func:`score_request_stream` is stateless: every scorable delivery is scored.
* :func:`serve_request_stream` answers each request once, from its earliest
  delivery.  Within a batch the earliest delivery is picked by a mergeable
  aggregate; against earlier batches a request is dropped when the index of
  decided requests has it from the same or an earlier arrival.  A delivery that
  arrived before the decided one appends a correction, and readers take the
  earliest.  Copies of a request share ``sent_at``, so
  only the index's folders for the batch's sent days are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.models import FittedChain
from tablefit.operators.requests import distinct_requests, assess_requests
from tablefit.operators.store import bind_to_signature, input_kinds, load_chain
from tablefit.schema import PREDICTION, REQUEST_SCHEMA
from tablefit.streaming.outputs import BatchOutput, DayIndex, utc_day
from tablefit.streaming.sources import file_stream


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_ID = ("request_id", T.LongType())
_SENT = ("sent_at", T.TimestampType())
_RECEIVED = ("received_at", T.TimestampType())
_PRED = (PREDICTION, T.DoubleType())
_WHY = [("reason", T.StringType()), ("column", T.StringType())]

# Bounds a batch, whatever the backlog.
FILES_PER_BATCH = 1000

SCORED = _schema(_ID, _RECEIVED, _PRED)
SCORED_REJECTS = _schema(_ID, _RECEIVED, *_WHY)
SERVED = _schema(_ID, _SENT, _RECEIVED, _PRED)
SERVED_REJECTS = _schema(_ID, _SENT, _RECEIVED, *_WHY)


def _earliest(answers: DataFrame) -> DataFrame:
    """The answer to each request's earliest delivery, without those it corrects."""
    first = F.min_by(F.struct(*answers.columns), "received_at").alias("_first")
    return answers.groupBy("request_id").agg(first).select("_first.*")


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    """Predictions written by :func:`score_request_stream`."""
    return BatchOutput(root, SCORED).read_all(spark)


def read_scored_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejects written by :func:`score_request_stream`."""
    return BatchOutput(root, SCORED_REJECTS).read_all(spark)


def read_served(spark: SparkSession, root: str) -> DataFrame:
    """Predictions written by :func:`serve_request_stream`, one per request."""
    return _earliest(BatchOutput(root, SERVED).read_all(spark))


def read_served_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejects written by :func:`serve_request_stream`, one per request."""
    return _earliest(BatchOutput(root, SERVED_REJECTS).read_all(spark))


def _write_decisions(
    assessed: DataFrame, chain: FittedChain, out: BatchOutput, rejects: BatchOutput, batch_id: int
) -> None:
    assessed = assessed.persist()
    try:
        rejects.write(assessed.where(F.col("reason").isNotNull()), batch_id)
        good = assessed.where(F.col("reason").isNull()).drop("reason", "column")
        out.write(chain.model.transform(good), batch_id)
    finally:
        assessed.unpersist()


def score_request_stream(
    spark: SparkSession,
    chain: FittedChain,
    source: str,
    out: str,
    rejects: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Score every delivery found under ``source`` and stop (available-now).

    Predictions go to ``out`` (request_id, received_at, price_prediction),
    unscorable deliveries to ``rejects`` with reason and first failing input.
    """
    stream = file_stream(spark, source, REQUEST_SCHEMA, max_files_per_trigger)
    predictions, set_aside = BatchOutput(out, SCORED), BatchOutput(rejects, SCORED_REJECTS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = bind_to_signature(batch, input_kinds(chain))
        _write_decisions(assess_requests(batch, chain.vocabularies), chain, predictions, set_aside, batch_id)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def serve_request_stream(
    spark: SparkSession,
    model_path: str,
    source: str,
    out: str,
    rejects: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Answer each request once, from its earliest delivery, as files arrive.

    The model is loaded once per run and every batch is checked against its
    saved signature.  Predictions go to ``out`` (request_id, sent_at,
    received_at, price_prediction); unscorable requests to ``rejects``.
    """
    loaded = load_chain(spark, model_path)
    chain = loaded.chain
    inputs = loaded.input_types()
    stream = file_stream(spark, source, REQUEST_SCHEMA, max_files_per_trigger)
    predictions, set_aside = BatchOutput(out, SERVED), BatchOutput(rejects, SERVED_REJECTS)

    # Requests decided so far, filed by the day they were sent; kept beside
    # the predictions, hidden from readers of them.
    index = DayIndex(f"{out.rstrip('/')}/_decided")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = distinct_requests(bind_to_signature(batch, inputs)).withColumn("_day", utc_day("sent_at")).persist()
        try:
            # Copies of a request share sent_at, so an earlier decision for a
            # request of this batch is filed under one of the batch's days.
            days = [r["_day"] for r in firsts.select("_day").distinct().collect()]
            if not days:
                return
            seen = index.decided(spark, days, batch_id)
            fresh = firsts
            if seen is not None:
                # A delivery that arrived before the answered one corrects the answer's arrival.
                known = seen.groupBy("request_id").agg(F.min("received_at").alias("_known"))
                fresh = firsts.join(known, "request_id", "left").where("_known IS NULL OR received_at < _known").drop("_known")
            _write_decisions(
                assess_requests(fresh.drop("_day"), chain.vocabularies), chain, predictions, set_aside, batch_id
            )
            index.write(fresh.select("request_id", "received_at", "_day"), "_day", batch_id)
        finally:
            firsts.unpersist()

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
