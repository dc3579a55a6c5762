"""Binary classification on categorical and numeric columns, reproducible for any row order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED, uniform_int
from tollgauge.operators.rowsets import literal_dataframe
from tollgauge.sources.storage import cached

_HOLDOUT_ONE_IN = 5
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_NUMERIC_FILL_VALUE = -1.0
_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 500_000


def is_held_out(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return whether the key falls in a deterministic 20% holdout sample."""
    return uniform_int(_HOLDOUT_ONE_IN, key, seed, "holdout") == 0


def repartition_by_key(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition and sort by key, since MLlib sampling depends on partition and row position."""
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def build_random_forest(
    trees: int,
    depth: int,
    min_leaf: int = 3,
    feature_share: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> RandomForestRegressor:
    """Build the default estimator: a random forest whose leaves hold the positive label rate.

    All trees are trained in one pass per level, and the split statistics are integers, so task
    completion order cannot change the model. The regressor chooses the same splits as MLlib's
    classifier, but the classifier then merges leaves with the same majority class, which
    collapses the scores for a rare outcome to a constant.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=str(feature_share),
        seed=seed,
    )


def with_probability(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability from a forest regressor or a probabilistic classifier."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        return scored.withColumn(output_col, vector_to_array(F.col("probability"))[1])
    return scored.withColumn(output_col, F.col("prediction"))


@dataclass(frozen=True)
class ClassificationTask:
    """A task that predicts a boolean `label` from features, for rows identified by `keys`."""

    keys: Sequence[str]
    label: str
    text_features: Sequence[str]
    numeric_features: Sequence[str]
    probability: str

    @property
    def features(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [*self.text_features, *self.numeric_features]

    def fit(self, df: DataFrame, estimator: Estimator) -> PipelineModel:
        """Train on the labelled rows. The returned pipeline includes the feature encoder."""
        encoder, train_df = self.examples(df)
        with cached(train_df):
            return PipelineModel([*encoder.stages, estimator.fit(train_df)])

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the model's positive-class probability."""
        scored = with_probability(
            model, df.withColumns(self._inputs()), self.probability
        )
        return scored.select(*df.columns, self.probability)

    def examples(self, df: DataFrame) -> tuple[PipelineModel, DataFrame]:
        """Return the fitted encoder and the labelled rows' keys, `features` and `label`.

        Categories seen during fitting are one-hot encoded; unseen ones encode as all zeros.
        Raises `ValueError` if no row is labelled.
        """
        labelled = df.dropna(subset=self.label).select(
            *self.keys, self.label, *self.features
        )
        row_count = labelled.count()
        if row_count == 0:
            raise ValueError(f"no row has a {self.label} to learn from")
        labelled = labelled.withColumns(self._inputs())
        encoder = self._encoder().fit(labelled)
        # Without metadata, trees treat one-hot columns as continuous, so any row count works.
        return encoder, encoder.transform(
            repartition_by_key(labelled, self.keys, row_count)
        ).select(
            *self.keys,
            F.col("features").alias("features", metadata={"ml_attr": {}}),
            F.col(self.label)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
        )

    def importance(self, model: PipelineModel, spark: SparkSession) -> DataFrame:
        """Rank the features by their share of the forest's total gain."""
        widths = [
            *map(len, model.stages[0].labelsArray),
            *[1] * len(self.numeric_features),
        ]
        gains = iter(model.stages[-1].featureImportances.toArray().tolist())
        importances = zip(
            self.features, [sum(islice(gains, width)) for width in widths]
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, 1)]
        return literal_dataframe(
            spark, rows, "feature string, importance double, importance_rank long"
        )

    def _inputs(self) -> dict[str, Column]:
        """Build the encoder's input columns, with nulls filled.

        Strings are prefixed because MLlib rejects empty ones. Numbers are cast to single precision
        to drop the low-order bits in which sums of doubles vary between runs.
        """
        strings = [
            F.nvl(F.concat(F.lit("="), name), F.lit("null"))
            for name in self.text_features
        ]
        fill_value = F.lit(_NUMERIC_FILL_VALUE)
        numbers = [
            F.nvl(F.col(name).cast("float"), fill_value)
            for name in self.numeric_features
        ]
        return {
            f"{name}_input": value
            for name, value in zip(self.features, strings + numbers)
        }

    def _encoder(self) -> Pipeline:
        text_cols, index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in self.text_features]
            for suffix in ("input", "index", "indicators")
        )
        numeric_cols = [f"{name}_input" for name in self.numeric_features]
        indexer = StringIndexer(
            inputCols=text_cols,
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        one_hot = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"
        )
        return Pipeline(stages=[indexer, one_hot, assembler])
