"""Watch list views that persist across Spark sessions without a metastore.

A view is a small JSON definition in the warehouse that specifies a model and a cohort, and holds no
data. Any session with read access resolves it against the current marts and model, using its own
report date. Reading a view never builds or writes anything.
"""

from dataclasses import asdict, dataclass
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tollgauge.models import churn
from tollgauge.operators import retention
from tollgauge.plans.churn_store import MODEL, SOURCE_MARTS, load_model
from tollgauge.sources.storage import file_sizes, read_json, write_json
from tollgauge.sources.warehouse import MARTS, VIEWS, Warehouse


@dataclass(frozen=True)
class WatchListView:
    """A view of active customers filtered by tenure and complaint count, scored by a stored model.

    `from_marts` is the warehouse holding the marts, if they are not stored with the view and model.
    """

    model: str = MODEL
    max_tenure: int = retention.MAX_NEW_TENURE
    min_complaints: int = retention.MIN_COMPLAINTS
    from_marts: str | None = None

    def publish(self, warehouse: Warehouse, name: str) -> None:
        """Save the view definition as `name`, replacing any existing one."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be the name of a view")
        write_json(
            warehouse.spark, warehouse.folder(VIEWS, f"{name}.json"), asdict(self)
        )

    def rows(self, warehouse: Warehouse, report_date: date) -> DataFrame:
        """Return the watch list as of `report_date`, from the current marts with feeds applied."""
        source = Warehouse(warehouse.spark, self.from_marts or warehouse.root)
        _, (customers, *other_marts) = source.read_together(MARTS, SOURCE_MARTS)
        cohort = retention.early_warning_cohort(
            customers, self.max_tenure, self.min_complaints
        )
        model = load_model(warehouse, self.model)
        return churn.live_watch_list(model, cohort, *other_marts, report_date)


def attach_views(
    spark: SparkSession, root: str, report_date: date | None = None
) -> list[str]:
    """Register a warehouse's current views as temp views and return their names."""
    warehouse, names = Warehouse(spark, root), []
    for file in sorted(file_sizes(spark, warehouse.folder(VIEWS, "*.json"))):
        if (definition := read_json(spark, file)) is not None:
            names.append(PurePosixPath(file).stem)
            df = WatchListView(**definition).rows(
                warehouse, report_date or date.today()
            )
            df.createOrReplaceTempView(names[-1])
    return names


def query_views(
    spark: SparkSession, root: str, statement: str, report_date: date | None = None
) -> DataFrame:
    """Run SQL against a warehouse's current views, as of today by default."""
    attach_views(spark, root, report_date)
    return spark.sql(statement)
