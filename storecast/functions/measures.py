"""The sales measures shared by the reports.

``orders`` is the number of distinct non-NULL order ids, ``qty`` the summed
quantity and ``rev`` the summed price.  ``price`` is already the line total,
so revenue never multiplies by quantity.  ``aov`` and ``aoq`` divide revenue
and quantity by orders and round half up to one decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS_TYPE = T.LongType()
QTY_TYPE = T.DecimalType(28, 0)
REV_TYPE = T.DecimalType(22, 2)
AOV_TYPE = T.DecimalType(22, 1)
AOQ_TYPE = T.DecimalType(30, 1)

MEASURES = ["orders", "qty", "rev", "aov", "aoq"]


def orders(col: str = "order_id") -> Column:
    """Distinct non-NULL order ids."""
    return F.count_distinct(F.col(col)).cast(ORDERS_TYPE).alias("orders")


def qty(col: str = "quantity") -> Column:
    """Summed quantity; NULL when every quantity is NULL."""
    return F.sum(F.col(col)).cast(QTY_TYPE).alias("qty")


def rev(col: str = "price") -> Column:
    """Summed line totals; NULL when every price is NULL."""
    return F.sum(F.col(col)).cast(REV_TYPE).alias("rev")


def rounded_ratio(numerator: Column, denominator: Column, result_type: T.DecimalType) -> Column:
    """``numerator / denominator`` rounded half up to one decimal.

    NULL when the numerator is NULL or the denominator is 0 or NULL.  The
    division is exact decimal arithmetic, so no double rounding occurs.
    """
    return F.round(F.try_divide(numerator, denominator), 1).cast(result_type)


def with_averages(df, orders_col: str = "orders", qty_col: str = "qty", rev_col: str = "rev"):
    """Add ``aov`` and ``aoq`` to a frame that already holds the three sums."""
    return df.withColumns({
        "aov": rounded_ratio(F.col(rev_col), F.col(orders_col), AOV_TYPE),
        "aoq": rounded_ratio(F.col(qty_col), F.col(orders_col), AOQ_TYPE),
    })


def base_measures() -> list[Column]:
    """``orders``, ``qty`` and ``rev`` as aggregate expressions."""
    return [orders(), qty(), rev()]
