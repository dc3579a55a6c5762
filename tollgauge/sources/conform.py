"""Cast landed data to a declared schema, regardless of its source types."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField, TimestampType

from tollgauge.functions.dates import millis_to_date, to_utc_date
from tollgauge.sources.schemas import Schema


class _ColumnCast(NamedTuple):
    source: Column
    value: Column
    can_fail: bool

    @property
    def failed(self) -> Column:
        return self.source.isNotNull() & self.value.isNull()


def _cast_field(field: StructField | None, data_type: str) -> _ColumnCast:
    if field is None:
        return _ColumnCast(F.lit(None), F.lit(None).cast(data_type), can_fail=False)
    source = F.col(field.name)
    if field.dataType.simpleString() == data_type:
        return _ColumnCast(source, source, can_fail=False)
    if data_type == "date" and isinstance(field.dataType, NumericType):
        value = millis_to_date(source.try_cast("bigint"))
    elif data_type == "date" and isinstance(field.dataType, TimestampType):
        value = to_utc_date(source)
    elif data_type == "bigint" and isinstance(field.dataType, FractionalType):
        value = F.when(source % 1 == 0, source.try_cast(data_type))
    else:
        value = source.try_cast(data_type)
    return _ColumnCast(source, value, can_fail=True)


def _build_casts(df: DataFrame, schema: Schema) -> dict[str, _ColumnCast]:
    fields = {field.name.lower(): field for field in df.schema}
    return {
        name: _cast_field(fields.get(name.lower()), dtype)
        for name, dtype in schema.items()
    }


def conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the declared columns, failing on any value that cannot be cast.

    Columns match by name, ignoring case. Missing ones become null and extra ones are dropped.
    A date column accepts dates, timestamps, ISO strings and epoch milliseconds.
    """

    def cast_or_raise(name: str, cast: _ColumnCast) -> Column:
        if not cast.can_fail:
            return cast.value
        message = F.lit(f"{name} cannot be stored as {schema[name]}: ")
        error = F.raise_error(F.concat(message, cast.source.cast("string")))
        return F.when(cast.failed, error).otherwise(cast.value)

    casts = _build_casts(df, schema)
    return df.select(
        [cast_or_raise(name, cast).alias(name) for name, cast in casts.items()]
    )


def try_conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Like `conform_schema`, but a value that cannot be cast becomes null.

    Adds a `cast_error` column with the name of the row's first failed column, or null.
    """
    casts = _build_casts(df, schema)
    errors = [
        F.when(cast.failed, name) for name, cast in casts.items() if cast.can_fail
    ]
    return df.select(
        *[cast.value.alias(name) for name, cast in casts.items()],
        F.coalesce(*errors, F.lit(None).cast("string")).alias("cast_error"),
    )


def cast_errors(df: DataFrame, schema: Schema) -> Column:
    """Return an array column with the `column_name` and `value` of each failed cast in a row."""
    failures = [
        F.when(
            cast.failed,
            F.struct(F.lit(name), cast.source.cast("string").alias("value")),
        )
        for name, cast in _build_casts(df, schema).items()
        if cast.can_fail
    ]
    failure_array = F.array(*failures).cast(
        "array<struct<column_name: string, value: string>>"
    )
    return F.array_compact(failure_array)


def normalize_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the given timestamp or epoch-millisecond columns to UTC dates."""
    casts = _build_casts(df, dict.fromkeys(columns, "date"))
    return df.withColumns({name: cast.value for name, cast in casts.items()})
