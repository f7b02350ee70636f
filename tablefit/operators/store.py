"""Save, load and describe fitted chains, bound to the schema they score.

A chain is saved with Spark's ML persistence, which writes through the Hadoop
file system API and so works on any storage Spark reaches.  Its signature, the
input fields and the columns scoring appends, is written beside it as a small
Parquet table, and every table scored later is checked against it.  Another one
holds the number of rows that the chain was fitted on.

A service finds its model through a list of the models put in service; the latest
one counts, and earlier ones stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.models import FittedChain
from tablefit.schema import REQUEST_INPUTS

SIGNATURE = "signature"
TRAINING = "training"
SIGNATURE_SCHEMA = T.StructType(
    [
        T.StructField("direction", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("field", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


class ModelNotFound(FileNotFoundError):
    """No saved chain at a path."""


class SignatureMismatch(ValueError):
    """A table does not match a chain's input signature."""


def _stage_outputs(stage) -> list[tuple[str, str]]:
    name = stage.__class__.__name__
    if name in ("VectorAssembler", "StandardScalerModel"):
        return [(stage.getOutputCol(), "vector")]
    if name == "StringIndexerModel":
        return [(stage.getOutputCol(), "double")]
    if name == "OneHotEncoderModel":
        return [(c, "vector") for c in stage.getOutputCols()]
    return [(stage.getPredictionCol(), "double")]


def input_kinds(chain: FittedChain) -> dict[str, str]:
    """The inputs a chain was fitted on, in request order, as text or numbers."""
    order = {c: i for i, c in enumerate(REQUEST_INPUTS)}
    inputs = sorted(chain.input_types, key=lambda c: order.get(c, len(order)))
    return {c: "string" if isinstance(chain.input_types[c], T.StringType) else "double" for c in inputs}


def signature_rows(chain: FittedChain) -> list[tuple[str, int, str, str]]:
    """(direction, position, field, data_type) for every input and appended column."""
    rows = [("input", i, c, kind) for i, (c, kind) in enumerate(input_kinds(chain).items())]
    outputs = [o for stage in chain.model.stages for o in _stage_outputs(stage)]
    rows += [("output", i, c, t) for i, (c, t) in enumerate(outputs)]
    return rows


def stage_rows(model: PipelineModel) -> list[tuple[int, str, list[str], str]]:
    """(position, stage, inputs, output) for every stage of a chain."""
    kinds = {
        "VectorAssembler": "assemble",
        "StandardScalerModel": "scale",
        "StringIndexerModel": "index",
        "OneHotEncoderModel": "encode",
    }
    out = []
    for i, stage in enumerate(model.stages):
        name = stage.__class__.__name__
        kind = kinds.get(name, "regress")
        if name == "VectorAssembler":
            inputs = list(stage.getInputCols())
        elif name == "OneHotEncoderModel":
            inputs = list(stage.getInputCols())
        elif kind == "regress":
            inputs = [stage.getFeaturesCol()]
        else:
            inputs = [stage.getInputCol()]
        output = ",".join(c for c, _ in _stage_outputs(stage))
        out.append((i, kind, inputs, output))
    return out


def save_chain(spark: SparkSession, chain: FittedChain, path: str) -> None:
    """Write the fitted chain and its signature to a new path.

    Refuses a path that exists; a failed write raises with its cause.
    """
    try:
        chain.model.write().save(path)
    except Exception as err:
        raise RuntimeError(f"could not save the model to {path}: {err}") from err
    rows = signature_rows(chain)
    spark.createDataFrame(rows, SIGNATURE_SCHEMA).coalesce(1).write.parquet(f"{path}/{SIGNATURE}")
    spark.createDataFrame([(chain.training_rows,)], "rows LONG").coalesce(1).write.parquet(f"{path}/{TRAINING}")


@dataclass(frozen=True)
class LoadedChain:
    """A chain restored from storage with the signature saved beside it."""

    chain: FittedChain
    signature: list[tuple[str, int, str, str]]

    def input_types(self) -> dict[str, str]:
        return {f: t for d, _, f, t in sorted(self.signature) if d == "input"}


def load_chain(spark: SparkSession, path: str) -> LoadedChain:
    """Restore a saved chain; ``ModelNotFound`` names a path that holds none."""
    try:
        signature = [tuple(r) for r in spark.read.parquet(f"{path}/{SIGNATURE}").collect()]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ModelNotFound(f"no saved model at {path}") from err
    model = PipelineModel.load(path)
    vocabularies = {
        s.getInputCol(): list(s.labels) for s in model.stages if s.__class__.__name__ == "StringIndexerModel"
    }
    kind = "linear" if model.stages[-1].__class__.__name__ == "LinearRegressionModel" else "forest"
    types = {f: T.StringType() if t == "string" else T.DoubleType() for d, _, f, t in sorted(signature) if d == "input"}
    try:
        rows = spark.read.parquet(f"{path}/{TRAINING}").first()["rows"]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = None  # saved before the number was kept
    return LoadedChain(FittedChain(model, vocabularies, types, kind, rows), signature)


@dataclass(frozen=True)
class ModelService:
    """The list, under ``folder``, of the models that were put in service."""

    folder: str

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("number LONG, model STRING").parquet(self.folder)

    def current(self, spark: SparkSession) -> str:
        """Path of the model in service; ``ModelNotFound`` if there was never one."""
        try:
            latest = self._records(spark).agg(F.max(F.struct("number", "model")).alias("latest")).first()["latest"]
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = None
        if latest is None:
            raise ModelNotFound(f"no model in service at {self.folder}")
        return latest["model"]

    def put(self, spark: SparkSession, model: str) -> None:
        """Put the model saved at a path in service."""
        try:
            number = self._records(spark).agg(F.max("number")).first()[0] or 0
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            number = 0
        spark.createDataFrame([(number + 1, model)], "number LONG, model STRING").coalesce(1).write.mode("append").parquet(self.folder)


def bind_to_signature(df: DataFrame, input_types: dict[str, str]) -> DataFrame:
    """Check a table against a chain's inputs and cast them to their types.

    Text inputs must be stored as text; numeric inputs take any numeric type
    and become doubles, so a label such as ``1`` reads ``1.0`` as in training.
    Other columns pass through.  Raises naming the first offending column.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    for field, kind in input_types.items():
        if field not in stored:
            raise SignatureMismatch(f"input column {field!r} is missing")
        if kind == "string" and not isinstance(stored[field], T.StringType):
            raise SignatureMismatch(f"input column {field!r} must be text, found {stored[field].simpleString()}")
        if kind == "double" and not isinstance(stored[field], numeric):
            raise SignatureMismatch(
                f"input column {field!r} must be numeric, found {stored[field].simpleString()}"
            )
    return df.select(
        *[
            F.col(c).cast(T.DoubleType()).alias(c) if input_types.get(c) == "double" else F.col(c)
            for c in df.columns
        ]
    )
