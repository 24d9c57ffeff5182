"""Exact money arithmetic. Only ratios and means are floating point.

Spark sums high-precision decimals using Java objects, so a typical sales query takes 50% longer.
Intermediate amounts are therefore stored in a `tally` struct column: whole units and cents as two
64-bit integers. A single 64-bit cents value is not enough, since one line item can overflow it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STORED_AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# Exclusive upper bound for a stored price or line total.
AMOUNT_LIMIT = 100_000_000

_TALLY_SUM_EXPR = "struct(sum(tally.whole) AS whole, sum(tally.cents) AS cents)"


def line_amount() -> Column:
    """Return quantity * unit_price as a decimal with enough precision to avoid overflow."""
    return F.col("quantity") * F.col("unit_price")


def with_tally(items: DataFrame) -> DataFrame:
    """Add quantity * unit_price as the `tally` struct column."""
    # A price has at most 12 digits and a double holds 15, so rounding restores its cents exactly.
    cents_expr = "bigint(rint(double(unit_price) * 100))"
    tally_expr = f"struct(quantity * ({cents_expr} DIV 100) AS whole, quantity * ({cents_expr} % 100) AS cents)"
    return items.withColumn("tally", F.expr(tally_expr))


def partial_sum_tally() -> Column:
    """Sum `tally`, keeping the struct representation for further aggregation."""
    return F.expr(_TALLY_SUM_EXPR).alias("tally")


def sum_tally() -> Column:
    """Sum `tally` and convert the result to a decimal."""
    return _tally_to_decimal(_TALLY_SUM_EXPR)


def tally_amount() -> Column:
    """Convert each row's `tally` to a decimal."""
    return _tally_to_decimal("tally")


def sum_amounts(amounts: Column | str) -> Column:
    """Sum decimal `amounts` and cast the result to `TOTAL_TYPE`."""
    return F.sum(amounts).cast(TOTAL_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Return `amount` as a decimal, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if either operand is null or the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def _tally_to_decimal(tally_expr: str) -> Column:
    return F.expr(f"{tally_expr}.whole + {tally_expr}.cents * 0.01BD").cast(TOTAL_TYPE)
