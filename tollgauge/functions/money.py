"""Exact monetary arithmetic. Amounts use decimals; only ratios and means use doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(12,2)"
TOTAL = "decimal(22,2)"
UNITS = "decimal(10,3)"
TOTAL_UNITS_TYPE = "decimal(20,3)"
RATE_TYPE = "decimal(8,4)"

Number = Decimal | int | float | str


def decimal_lit(value: Number) -> Column:
    """Create a decimal literal from the value's string form, so that 0.3 is represented exactly."""
    return F.lit(Decimal(str(value)))


def total(amount: Column | str, as_type: str = TOTAL) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(as_type)


def total_if(condition: Column, amount: Column, as_type: str = TOTAL) -> Column:
    """Compute `total` over the rows that match the condition."""
    return total(F.when(condition, amount), as_type)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column) -> Column:
    """Divide the exact sum by the count, avoiding `avg`'s rounding and row-order dependence."""
    return ratio(F.sum(amount), F.count(amount))


def fits_amount_type(amount: Column) -> Column:
    """Return whether the amount is null or fits `AMOUNT`, the type used for bill lines."""
    return amount.isNull() | amount.try_cast(AMOUNT).isNotNull()


def round_to_cents(amount: Column, as_type: str = TOTAL) -> Column:
    """Round half to even to two decimal places, returning null if `as_type` overflows."""
    return F.bround(amount, 2).try_cast(as_type)


def rescale(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute `amount * numerator / denominator`, rounding half to even to cents exactly once.

    Dividing high-precision decimals can reduce the scale to as few as six digits, turning a near
    tie into an exact tie. To avoid double rounding, the integer quotient is computed separately,
    so the small remainder can be divided with enough scale. The rates (`numerator` and
    `denominator`) must fit decimal(9,4).
    """
    divisor = denominator.cast("decimal(9,4)")
    product = amount.cast(TOTAL) * numerator.cast("decimal(9,4)")
    remainder = product % divisor
    quotient = ((product - remainder) / divisor).cast("decimal(30,0)")
    return (quotient + F.bround(remainder / divisor, 2)).cast(TOTAL)
