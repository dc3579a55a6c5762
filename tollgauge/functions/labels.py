"""Normalise labels with inconsistent case and surrounding spaces. Never use these on IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RENTAL = "RENTAL"
USAGE = "USAGE"
OVERAGE = "OVERAGE"

VOICE = "VOICE"
DATA = "DATA"


def format_label_sql(column: str) -> str:
    """Return the SQL expression used by `format_label`."""
    return f"initcap(trim(`{column}`)) AS `{column}`"


def format_label(column: str) -> Column:
    """Trim and title-case a label for display in reports."""
    return F.expr(format_label_sql(column))


def normalise_label(label: Column | str) -> Column:
    """Trim and uppercase a label for comparison."""
    return F.upper(F.trim(label))


def matches_label(label: Column | str, *values: str) -> Column:
    """Return whether the trimmed label is one of `values`, ignoring case."""
    return normalise_label(label).isin([value.upper() for value in values])


def has_charge_type(*charge_types: str) -> Column:
    """Return whether a bill line has one of the given charge types."""
    return matches_label("charge_type", *charge_types)
