"""Monetary arithmetic in integer cents. Amounts stay 64-bit integers; only rates are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def zero_to_null(number: ColumnOrName) -> Column:
    """Replace 0 with null."""
    return F.nullif(number, F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount))


def widen_amount(amount: ColumnOrName) -> Column:
    """Cast to `decimal(38,0)` so that sums of 64-bit amounts cannot overflow."""
    return as_column(amount).cast("decimal(38,0)")


def array_sum(amounts: ColumnOrName) -> Column:
    """Sum an array of signed amounts, skipping nulls. Returns 0 for a null array and null on 64-bit overflow."""
    decimal_sum = F.aggregate(
        amounts, widen_amount(F.lit(0)), lambda acc, x: acc + or_zero(x)
    )
    return or_zero(decimal_sum).try_cast("long")


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def truncated_average(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the average in integer cents, truncated toward zero; 0 if `count` is 0."""
    return F.when(as_column(count) > 0, integer_divide(amount, count)).otherwise(0)


def rounded_average(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the average rounded to the nearest cent, with ties toward positive infinity; 0 if `count` is 0."""
    amount = as_column(amount)
    count = as_column(count)
    remainder = F.pmod(amount, count)
    rounded = integer_divide(amount - remainder, count) + (remainder * 2 >= count).cast(
        "long"
    )
    return F.when(count > 0, rounded).otherwise(0)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, rounded half up to two decimals; null if `denominator` is 0."""
    unrounded = F.try_divide(
        as_column(numerator).cast("decimal(19,0)") * 100, denominator
    )
    return unrounded.cast("decimal(5,2)")


def paid_price(selling_price: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the unit price paid for a line item. A price of 0 is valid; only null triggers the fallback."""
    return F.coalesce(selling_price, price, F.lit(0)).cast("long")


def line_revenue(
    selling_price: ColumnOrName, price: ColumnOrName, quantity: ColumnOrName
) -> Column:
    """Return a line item's revenue, or null on 64-bit overflow so that one bad record cannot fail the job."""
    return F.try_multiply(paid_price(selling_price, price), quantity)
