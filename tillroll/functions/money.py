"""Exact decimal money expressions.

Revenue and profit are rounded to cents on each row, half away from zero,
and profit is rounded on its own rather than derived from rounded revenue:
for 1 unit at 10.05 with 10% off and cost 10.00, revenue is 9.05 and
profit is -0.96, not -0.95.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import AMOUNT


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_revenue(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """quantity x price x (1 - discount) in exact decimals, before rounding."""
    return _c(quantity) * _c(unit_price) * (F.lit(1) - _c(discount))


def exact_profit(quantity="quantity", unit_price="unit_price", discount="discount",
                 cost_price="cost_price") -> Column:
    """quantity x (price x (1 - discount) - cost) in exact decimals, before rounding."""
    return _c(quantity) * (_c(unit_price) * (F.lit(1) - _c(discount)) - _c(cost_price))


def revenue(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """Per-row revenue, rounded half away from zero to cents, as decimal(12,2)."""
    return F.round(exact_revenue(quantity, unit_price, discount), 2).cast(AMOUNT)


def profit(quantity="quantity", unit_price="unit_price", discount="discount",
           cost_price="cost_price") -> Column:
    """Per-row profit, rounded on its own half away from zero to cents, as decimal(12,2)."""
    return F.round(exact_profit(quantity, unit_price, discount, cost_price), 2).cast(AMOUNT)


def gross(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity x price before any discount, exact."""
    return _c(quantity) * _c(unit_price)


def with_revenue(sales):
    """Add the derived ``revenue`` column to a sales DataFrame."""
    return sales.withColumn("revenue", revenue())


def with_profit(sales):
    """Add the derived ``profit`` column to a sales DataFrame."""
    return sales.withColumn("profit", profit())


def with_money(sales):
    """Add the derived ``revenue`` and ``profit`` columns to a sales DataFrame."""
    return sales.withColumns({"revenue": revenue(), "profit": profit()})


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the divisor is zero or null.

    Both sides are converted to double before dividing, so the ratio is not cut
    to the few decimal places a decimal division would keep.
    """
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))
