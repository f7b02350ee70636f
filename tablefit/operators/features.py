"""Feature stages of the price model and the statistics they learn.

The chain uses stock MLlib stages so that a saved model loads and scores
without this package:

* a ``VectorAssembler`` packs the continuous inputs into a vector,
* a ``StandardScaler`` divides each slot by its sample standard deviation,
  without centring (a slot with no spread becomes 0),
* one ``StringIndexerModel`` per categorical input maps its label, the value as
  text, to its rank by training frequency (ties by label),
* a second ``VectorAssembler`` puts the four indexes first and the scaled slots
  after them; the indexes carry nominal metadata, so trees split them as sets.

All four vocabularies are learned in a single aggregation over the training
rows instead of one pass per indexer.  Only the vocabularies reach the driver,
where a fitted indexer keeps them; a learner with a limit checks it first.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.columns import label_text
from tablefit.schema import CATEGORICAL, CONTINUOUS, FEATURES, INDEX_COLUMNS, KEY, SCALED, UNSCALED


def continuous_assembler(continuous: list[str] = CONTINUOUS) -> VectorAssembler:
    """Continuous inputs to ``unscaled_continuous_features``; NaN fails the job."""
    return VectorAssembler(inputCols=list(continuous), outputCol=UNSCALED, handleInvalid="error")


def continuous_scaler() -> StandardScaler:
    """Divide by the sample standard deviation, without centring."""
    return StandardScaler(inputCol=UNSCALED, outputCol=SCALED, withMean=False, withStd=True)


def feature_assembler(index_columns: list[str] = INDEX_COLUMNS) -> VectorAssembler:
    """The four indexes first, then the scaled continuous slots."""
    return VectorAssembler(inputCols=[*index_columns, SCALED], outputCol=FEATURES, handleInvalid="error")


def continuous_array(complete: DataFrame, continuous: list[str] = CONTINUOUS, key: str = KEY) -> DataFrame:
    """Key and the continuous inputs as one array of doubles, in slot order.

    A NaN fails the query with the column's name, as the assembler would fail
    without it.
    """
    slots = [
        F.when(F.isnan(F.col(c)), F.raise_error(F.lit(f"NaN in continuous input column {c}")))
        .otherwise(F.col(c).cast(T.DoubleType()))
        for c in continuous
    ]
    return complete.select(key, F.array(*slots).alias(UNSCALED))


def labels_of(df: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """(column, label) per row and categorical input; labels as text, nulls kept."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), label_text(F.col(c), types[c]).alias("label"))
            for c in categorical
        ]
    )
    return df.select(F.inline(pairs))


def vocabulary_table(train: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """Each input's labels with their index and training count.

    Index 0 is the most frequent label; ties go by label.  One aggregation for
    all inputs; the ranking window is partitioned by input column and sees only
    distinct labels.
    """
    counts = (
        labels_of(train, categorical)
        .where(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.select(
        "column", "label", (F.row_number().over(order) - 1).cast(T.IntegerType()).alias("index"), "n"
    )


def learn_vocabularies(
    train: DataFrame, categorical: list[str] = CATEGORICAL, max_labels: int | None = None
) -> dict[str, list[str]]:
    """Labels per input in index order, learned in one pass over training rows.

    Raises naming the input when one has no label or, with ``max_labels``, more
    than that; labels are counted before any is fetched.
    """
    counts = (
        labels_of(train, categorical)
        .where(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if max_labels is not None:
        widths = {r["column"]: r["count"] for r in counts.groupBy("column").count().collect()}
        for c in categorical:
            if widths.get(c, 0) > max_labels:
                raise ValueError(f"categorical input {c!r} has {widths[c]} labels, more than the {max_labels} allowed")
    rows = counts.collect()
    if not rows:
        raise ValueError("no training rows: every row was incomplete or on the validation side")
    found: dict[str, list[tuple[int, str]]] = {c: [] for c in categorical}
    for r in rows:
        found[r["column"]].append((r["n"], r["label"]))
    for c in categorical:
        if not found[c]:
            raise ValueError(f"categorical input {c!r} has no labels in the training rows")
    return {c: [label for _, label in sorted(found[c], key=lambda t: (-t[0], t[1]))] for c in categorical}


def indexer_models(
    vocabularies: dict[str, list[str]], handle_invalid: str = "error"
) -> list[StringIndexerModel]:
    """One fitted string indexer per input, from learned vocabularies."""
    return [
        StringIndexerModel.from_labels(
            labels, inputCol=c, outputCol=f"{c}_index", handleInvalid=handle_invalid
        )
        for c, labels in vocabularies.items()
    ]


def scale_rows(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with their continuous inputs divided by the deviation of ``train``."""
    assembler = continuous_assembler()
    return continuous_scaler().fit(assembler.transform(train)).transform(assembler.transform(rows))


def index_rows(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with category indexes learned on ``train``.

    A label that ``train`` lacks gets the vocabulary's size as its index; the
    column still declares only the vocabulary's labels as its categories.
    """
    vocabularies = learn_vocabularies(train)
    for indexer in indexer_models(vocabularies, "keep"):
        rows = indexer.transform(rows)
    declared = {
        f"{c}_index": F.col(f"{c}_index").alias(
            f"{c}_index", metadata={"ml_attr": {"name": f"{c}_index", "type": "nominal", "vals": labels}}
        )
        for c, labels in vocabularies.items()
    }
    return rows.select(*[declared.get(c, F.col(c)) for c in rows.columns])


def assemble_rows(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the eleven-slot model input, every statistic learned on ``train``."""
    return feature_assembler().transform(scale_rows(train, index_rows(train, rows)))


def scaler_statistics(train: DataFrame, continuous: list[str] = CONTINUOUS) -> DataFrame:
    """Per continuous slot: training rows and the sample standard deviation."""
    stats = train.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.stddev_samp(F.col(c).cast(T.DoubleType())).alias(f"{c}__sd") for c in continuous],
    )
    items = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column"),
                F.col("_rows").alias("rows"),
                F.col(f"{c}__sd").alias("stddev"),
            )
            for i, c in enumerate(continuous)
        ]
    )
    return stats.select(F.inline(items))
