"""The staging layer: raw tables with label columns standardised and other columns unchanged."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.labels import format_label_sql
from tollgauge.operators.rowsets import union_all

LABEL_COLUMNS = {
    "dim_customer": ["region", "segment"],
    "dim_plan": ["plan_name", "plan_type", "tier"],
    "dim_date": ["month_name"],
    "fact_usage": ["event_type"],
    "fact_billing": ["charge_type"],
}


def staging_select_exprs(table: str, columns: Iterable[str]) -> list[str]:
    """Build the SQL select expressions for staging one of the five raw tables."""
    return [
        format_label_sql(name) if name in LABEL_COLUMNS[table] else f"`{name}`"
        for name in columns
    ]


def stage_table(table: str, raw_df: DataFrame) -> DataFrame:
    """Standardise the label columns of one of the five raw tables."""
    return raw_df.selectExpr(staging_select_exprs(table, raw_df.columns))


def label_counts(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table, label column and value, scanning each table once."""
    labels = union_all(
        df.unpivot([], LABEL_COLUMNS[table], "column_name", "label").withColumn(
            "table_name", F.lit(table)
        )
        for table, df in staged_tables.items()
    )
    return labels.groupBy("table_name", "column_name", "label").agg(
        F.count("*").alias("row_count")
    )
