"""Build and query the date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.operators.rowsets import latest_per_key, scalar_aggregate
from tollgauge.sources import schemas

PERIOD_MONTHS = 18
PERIOD_END = date(2023, 7, 1)

_SATURDAY = 5


def date_dimension(
    spark: SparkSession, start: Column | date, num_months: int = PERIOD_MONTHS
) -> DataFrame:
    """Generate one row per day for `num_months` full months, starting with the month of `start`."""
    if num_months < 1:
        raise ValueError(f"a calendar needs at least one month, not {num_months}")
    first_day = F.col("first")
    epoch_days = F.sequence(F.unix_date(first_day), F.unix_date(F.last_day(first_day)))
    month_start = F.add_months(truncate_to_month(F.lit(start)), F.col("id").cast("int"))
    months = spark.range(num_months).select(month_start.alias("first"))
    day = F.date_from_unix_date("day_number")
    columns = {
        "date_key": F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day),
        "date": day,
        "year": F.year(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "month_name": F.monthname(day),
        "day_of_week": F.weekday(day),
        "is_weekend": F.weekday(day) >= _SATURDAY,
        "month_start": truncate_to_month(day),
    }
    return months.select(F.explode(epoch_days).alias("day_number")).select(
        [
            columns[name].cast(data_type).alias(name)
            for name, data_type in schemas.DATE.items()
        ]
    )


def next_period_start(dates: DataFrame) -> Column:
    """Return the first day of the month following the calendar's last month."""
    return scalar_aggregate(dates, F.add_months(truncate_to_month(F.max("date")), 1))


def calendar_days(dates: DataFrame, date_alias: str, *columns: str) -> DataFrame:
    """Deduplicate the calendar by date to prevent join fan-out, renaming `date` to `date_alias`."""
    return latest_per_key(dates, ["date"], ["date_key"]).select(
        F.col("date").alias(date_alias), *columns
    )


def calendar_months(dates: DataFrame) -> DataFrame:
    """Return the distinct calendar months as `m`."""
    return dates.select(F.col("month_start").alias("m")).distinct()


def expand_months(
    df: DataFrame, dates: DataFrame, start: Column, end: Column | None = None
) -> DataFrame:
    """Explode each row into one row per calendar month `m` from `start` to `end`, inclusive.

    A null `end` defaults to the end of the calendar, and a null `start` produces no rows. The
    months are passed to the tasks as one small array, which avoids a join or shuffle.
    """
    end = F.coalesce(F.lit(end), F.lit(date.max))
    months = scalar_aggregate(dates, F.collect_set("month_start"))
    months_in_range = F.filter("_months", lambda month: month.between(start, end))
    return (
        df.withColumn("_months", months)
        .withColumn("m", F.explode(months_in_range))
        .drop("_months")
    )
