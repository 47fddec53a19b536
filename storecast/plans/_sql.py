"""Pieces of the SQL statements that state the reports' results in DuckDB.

Each statement is a second, independent description of a report, run by the
tests over the same Parquet tables.  DuckDB divides decimals as doubles,
so the one-decimal averages are written in exact integer arithmetic:
``round(x / n, 1)`` half up equals ``floor((200x + 10n) / 20n) / 10`` for a
non-negative ``x`` with at most two decimals.
"""

from __future__ import annotations


def ratio_sql(x: str, n: str, decimal_type: str) -> str:
    """Exact half-up one-decimal ratio in DuckDB; NULL when n is 0."""
    return (f"CAST(((CAST({x} * 200 AS HUGEINT) + 10 * {n}) // NULLIF(20 * {n}, 0)) * 0.1 "
            f"AS {decimal_type})")


def measures_sql(order_col: str = "order_id", qty_col: str = "quantity",
                 price_col: str = "price") -> str:
    """orders, qty and rev as DuckDB aggregates with the report types."""
    return (f"CAST(count(DISTINCT {order_col}) AS BIGINT) AS orders, "
            f"CAST(sum({qty_col}) AS DECIMAL(28,0)) AS qty, "
            f"CAST(sum({price_col}) AS DECIMAL(22,2)) AS rev")


AVERAGES_SQL = (f"{ratio_sql('rev', 'orders', 'DECIMAL(22,1)')} AS aov, "
                f"{ratio_sql('qty', 'orders', 'DECIMAL(30,1)')} AS aoq")

BAND_SQL = """CASE WHEN {t} < 240 THEN 'Temp < 240'
     WHEN {t} > 240 AND {t} <= 260 THEN 'Temp - 240-260'
     WHEN {t} > 260 AND {t} <= 280 THEN 'Temp - 260-280'
     WHEN {t} > 280 AND {t} <= 300 THEN 'Temp - 280-300'
     WHEN {t} > 300 THEN 'Temp > 300' END"""


def band_sql(t: str) -> str:
    return BAND_SQL.format(t=t)
