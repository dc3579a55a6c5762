"""Warehouse persistence for the churn features and model."""

from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tollgauge.models import churn, drift
from tollgauge.operators import features
from tollgauge.plans import layers
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.lineage import Lineage
from tollgauge.sources.storage import (
    checkpoint,
    mark_complete,
    run_concurrently,
    write_table,
)
from tollgauge.sources.warehouse import MARTS, MODELS, Warehouse

SOURCE_MARTS = ("dim_customer", "dim_plan", "fact_usage_daily", "fact_billing")
MODEL = "churn_classifier"

_FEATURES = "churn_features"
_PROFILE = "training_profile"


class ChurnStore:
    """Loads the stored marts, features and model for scoring jobs, building any that are missing.

    By default, the marts reflect the tables in `data_dir` without feeds, regardless of earlier
    runs. If `from_marts` is set, that warehouse's marts are used as is, including feeds. Features
    with a different lineage are rebuilt, but the model is not: jobs that share an `out_dir` use
    the same model until it is retrained.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        from_marts: str | None = None,
    ):
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir)
        self.from_marts = from_marts
        if from_marts:
            mart_lineage, self.marts = Warehouse(spark, from_marts).read_together(
                MARTS, SOURCE_MARTS
            )
            self.customers = self.marts[0]
        else:
            mart_lineage = layers.mart_lineage(self.inputs)
            self.customers = self.inputs.customers
        self.lineage = Lineage.of(marts=mart_lineage.version)

    @cached_property
    def marts(self) -> list[DataFrame]:
        """The stored customer, plan, daily usage and billing marts."""
        return layers.get_or_build_marts(self.inputs, self.warehouse, SOURCE_MARTS)

    @cached_property
    def features(self) -> DataFrame:
        """The stored feature table, rebuilt if missing or stale."""
        return self.warehouse.provide(
            MARTS, _FEATURES, self.lineage, self._feature_rows
        )

    @cached_property
    def model(self) -> PipelineModel:
        """The saved model, trained first if none exists."""
        return load_model(self.warehouse) if self._trained_on() else self.retrain()

    @property
    def scoring_lineage(self) -> Lineage:
        """The mart and model versions used for scoring."""
        if not self._trained_on():
            self.retrain()
        return self.lineage.plus(model=self._trained_on().version)

    @property
    def training_profile(self) -> DataFrame:
        """The feature profile saved with the model, or the current profile if there is no model."""
        if not self._trained_on():
            return self._profile
        return self.inputs.spark.read.parquet(
            self.warehouse.folder(MODELS, MODEL, _PROFILE)
        )

    def rebuild_features(self) -> DataFrame:
        """Recompute and overwrite the feature table."""
        self.features = self.warehouse.write(
            MARTS, _FEATURES, self._feature_rows(), self.lineage
        )
        return self.features

    def retrain(
        self, trees: int = churn.TREES, depth: int = churn.DEPTH
    ) -> PipelineModel:
        """Train on the feature table and overwrite the saved model."""
        train = partial(churn.train_churn_model, self.features, trees, depth)
        model, _ = run_concurrently(self.inputs.spark, train, lambda: self._profile)
        self.save(model, MODEL, trees=trees, depth=depth)
        self.model = model
        return model

    def bring_up_to_date(
        self, trees: int = churn.TREES, depth: int = churn.DEPTH
    ) -> None:
        """Rebuild whichever of the marts, features and model are missing or stale."""
        marts = self.marts
        self.features = self.warehouse.provide(
            MARTS, _FEATURES, self.lineage, lambda: features.churn_features(*marts)
        )
        if self._trained_on() != self.lineage.plus(trees=trees, depth=depth):
            self.retrain(trees, depth)

    def save(self, model: MLWritable, name: str, **hyperparams: object) -> str:
        """Overwrite the named model, its feature profile and its lineage, and return its path."""
        spark = self.inputs.spark
        path = self.warehouse.folder(MODELS, name)
        model.write().overwrite().save(path)
        write_table(self._profile, f"{path}/{_PROFILE}")
        mark_complete(spark, path)
        self.lineage.plus(**hyperparams).write(spark, path)
        return path

    def scored(self) -> DataFrame:
        """Return every customer's features, `held_out` flag and churn score."""
        return churn.score_churn(
            self.model, self.features.withColumn("held_out", churn.held_out())
        )

    @cached_property
    def _profile(self) -> DataFrame:
        return checkpoint(drift.feature_profile(churn.CHURN, self.features))

    def _feature_rows(self) -> DataFrame:
        """Compute features from the marts if they are up to date, otherwise from the raw inputs."""
        inputs = self.inputs
        if self.from_marts or not layers.find_stale_marts(
            inputs, self.warehouse, SOURCE_MARTS
        ):
            return features.churn_features(*self.marts)
        return features.churn_features_from_raw(
            inputs.usage, inputs.billing, inputs.customers, inputs.plans, inputs.dates
        )

    def _trained_on(self) -> Lineage | None:
        return Lineage.read(self.inputs.spark, self.warehouse.folder(MODELS, MODEL))


def load_model(warehouse: Warehouse, name: str = MODEL) -> PipelineModel:
    """Load a saved model, raising `FileNotFoundError` if it is missing or partially written."""
    path = warehouse.folder(MODELS, name)
    if not Lineage.read(warehouse.spark, path):
        raise FileNotFoundError(
            f"{path} is missing or incomplete; train the model again"
        )
    return PipelineModel.load(path)
