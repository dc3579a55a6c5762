"""Content hashing to detect duplicate or modified bill lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgauge.functions.labels import normalise_label
from tollgauge.functions.money import TOTAL

# These define the hash input format. Changing them would invalidate every stored hash.
_SEPARATOR = "|"
_NULL_PLACEHOLDER = "nan"


def bill_line_hash() -> Column:
    """Compute the SHA-1 hash of a bill line's customer, month, charge type, plan and amount.

    The amount is formatted to two decimal places, then at most one trailing zero is removed:
    199.0, 12.5, 12.34.
    """
    fields = [
        F.col("customer_id"),
        F.col("bill_month").cast("string"),
        normalise_label("charge_type"),
        F.col("plan_id"),
        F.regexp_replace(F.col("billed_amount").cast(TOTAL).cast("string"), "0$", ""),
    ]
    return F.sha1(
        F.concat_ws(
            _SEPARATOR, *[F.nvl(field, F.lit(_NULL_PLACEHOLDER)) for field in fields]
        )
    )
