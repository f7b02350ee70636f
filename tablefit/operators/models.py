"""Fit the price model chains: a regression forest and a least-squares model.

Both chains share the feature stages of :mod:`tablefit.operators.features` and
are fitted on training rows only, so no validation row changes a fitted value.
Training rows are persisted (memory, spilling to disk) for the passes the
scaler and the learners make, and released after the fit; a lost executor
recomputes its part from the source.

A forest samples rows by their partition and place there.  Its training rows are
therefore dealt by content to a number of partitions that follows from how many rows
there are, and sorted, so that the same rows give the same forest on any cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.columns import label_text
from tablefit.operators.features import (
    continuous_assembler,
    continuous_scaler,
    feature_assembler,
    indexer_models,
    learn_vocabularies,
)
from tablefit.schema import CATEGORICAL, CONTINUOUS, FEATURES, LABEL, PREDICTION, SCALED

FOREST_SEED = 42
LEAST_PARTS = 16
FITS_AT_ONCE = 2
LINEAR_FEATURES = "linear_features"


@dataclass(frozen=True)
class ForestSettings:
    """The forest: 20 trees of depth at most 5 on 32 bins, variance impurity,
    bootstrap samples at rate 1, a third of the features tried per node.

    Training rows are dealt to one part per ``rows_per_part`` of them, 16 at least:
    more parts let more cores take part, and another number gives another forest.
    """

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    feature_subset: str = "onethird"
    subsampling_rate: float = 1.0
    seed: int = FOREST_SEED
    rows_per_part: int = 1_000_000

    def regressor(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=FEATURES,
            labelCol=LABEL,
            predictionCol=PREDICTION,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            impurity="variance",
            bootstrap=True,
            subsamplingRate=self.subsampling_rate,
            featureSubsetStrategy=self.feature_subset,
            seed=self.seed,
            # Deep trees would otherwise be walked from the root again for each level.
            cacheNodeIds=self.max_depth > 5,
        )


@dataclass(frozen=True)
class FittedChain:
    """A fitted chain with the vocabularies, input types and number of rows it was fitted on."""

    model: PipelineModel
    vocabularies: dict[str, list[str]]
    input_types: dict[str, T.DataType] = field(default_factory=dict)
    kind: str = "forest"
    training_rows: int | None = None

    def known_labels(self, df: DataFrame) -> Column:
        """True where every categorical input of a row is in its vocabulary."""
        types = {f.name: f.dataType for f in df.schema.fields}
        return reduce(
            and_,
            [
                F.coalesce(label_text(F.col(c), types[c]).isin(labels), F.lit(False))
                for c, labels in self.vocabularies.items()
            ],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Rows whose labels are all known, with the chain's appended columns."""
        return self.model.transform(df.where(self.known_labels(df)))

    def indexers(self) -> list:
        return [s for s in self.model.stages if s.__class__.__name__ == "StringIndexerModel"]


def _dealt(train: DataFrame, settings: ForestSettings) -> tuple[DataFrame, int]:
    """Training rows dealt by content, persisted, and their number."""
    source = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = source.count()
        parts = max(LEAST_PARTS, -(-rows // settings.rows_per_part))
        dealt = source.repartition(parts, *train.columns).sortWithinPartitions(*train.columns)
        dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
        dealt.count()
    finally:
        source.unpersist()
    return dealt, rows


def _fit_forests(ready: DataFrame, candidates: list[ForestSettings]) -> list[RandomForestRegressionModel]:
    """Each candidate's forest, a few fitted at once so that one's tasks take the cores that another leaves idle."""
    largest_first = sorted(range(len(candidates)), key=lambda i: -candidates[i].num_trees * candidates[i].max_depth)
    inherit = inheritable_thread_target(ready.sparkSession)
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = {i: pool.submit(inherit(candidates[i].regressor().fit), ready) for i in largest_first}
        return [fits[i].result() for i in range(len(candidates))]


def fit_forest_chains(
    train: DataFrame,
    candidates: list[ForestSettings],
    continuous: list[str] = CONTINUOUS,
    categorical: list[str] = CATEGORICAL,
) -> list[FittedChain]:
    """One chain per candidate, all with the same assembler, scaler and indexers.

    These are learned once, and every forest learns from the same dealt rows, whose features
    are computed once; each chain is the one that its settings would give alone.  The
    candidates must deal rows alike.
    """
    cached, rows = _dealt(train, candidates[0])
    ready = None
    try:
        vocabularies = learn_vocabularies(cached, categorical, min(c.max_bins for c in candidates))
        stages = [
            continuous_assembler(continuous),
            continuous_scaler(),
            *indexer_models(vocabularies),
            feature_assembler([f"{c}_index" for c in categorical]),
        ]
        features = Pipeline(stages=stages).fit(cached)
        ready = features.transform(cached).select(FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        ready.count()
        cached.unpersist()
        forests = _fit_forests(ready, candidates)
    finally:
        cached.unpersist()
        if ready is not None:
            ready.unpersist()
    types = {f.name: f.dataType for f in train.schema.fields if f.name in (*continuous, *categorical)}
    return [FittedChain(PipelineModel([*features.stages, f]), vocabularies, types, "forest", rows) for f in forests]


def fit_forest_chain(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    continuous: list[str] = CONTINUOUS,
    categorical: list[str] = CATEGORICAL,
) -> FittedChain:
    """Fit assembler, scaler, the four indexers and the forest on training rows."""
    return fit_forest_chains(train, [settings], continuous, categorical)[0]


def fit_linear_chain(
    train: DataFrame,
    continuous: list[str] = CONTINUOUS,
    categorical: list[str] = CATEGORICAL,
) -> FittedChain:
    """Fit the least-squares chain: scaled continuous slots plus one indicator
    per label of each input, the label with the largest index left to the
    intercept.  An input with a single label adds no term.  No penalty.  Up to 4096
    terms are solved through the normal equations, more by an iterative solver that
    never forms their matrix."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        vocabularies = learn_vocabularies(cached, categorical)
        varied = [c for c in categorical if len(vocabularies[c]) > 1]
        onehot_cols = [f"{c}_indicators" for c in varied]
        encoders = [OneHotEncoder(inputCols=[f"{c}_index" for c in varied], outputCols=onehot_cols, dropLast=True)] if varied else []
        stages = [
            continuous_assembler(continuous),
            continuous_scaler(),
            *indexer_models(vocabularies),
            *encoders,
            VectorAssembler(inputCols=[SCALED, *onehot_cols], outputCol=LINEAR_FEATURES),
            LinearRegression(
                featuresCol=LINEAR_FEATURES,
                labelCol=LABEL,
                predictionCol=PREDICTION,
                regParam=0.0,
                elasticNetParam=0.0,
                fitIntercept=True,
                standardization=False,
                solver="auto",
                tol=1e-12,
                maxIter=1000,
            ),
        ]
        model = Pipeline(stages=stages).fit(cached)
    finally:
        cached.unpersist()
    types = {f.name: f.dataType for f in train.schema.fields if f.name in (*continuous, *categorical)}
    return FittedChain(model, vocabularies, types, "linear", rows)


def linear_terms(chain: FittedChain, continuous: list[str] = CONTINUOUS) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted linear chain, intercept first."""
    lr = chain.model.stages[-1]
    names = list(continuous)
    for c, labels in chain.vocabularies.items():
        names += [f"{c}={label}" for label in labels[:-1]]
    coefficients = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + list(zip(names, coefficients))


def forest_trees(chain: FittedChain) -> list[tuple[int, int, int, int]]:
    """(tree, depth, nodes, leaves) of each tree of a fitted forest."""
    forest = chain.model.stages[-1]
    out = []
    for i, tree in enumerate(forest.trees):
        nodes = tree.numNodes
        out.append((i, tree.depth, nodes, (nodes + 1) // 2))
    return out


def feature_importances(chain: FittedChain) -> list[float]:
    """Share of the forest's variance reduction per feature slot."""
    return chain.model.stages[-1].featureImportances.toArray().tolist()


# The source column of each feature slot, in slot order.
FEATURE_SOURCES = [*CATEGORICAL, *CONTINUOUS]
