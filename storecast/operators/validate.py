"""Column rules, key checks and link checks.

Parquet tables and file readers accept NULLs in "not null" columns and text
of any length, and Spark has no primary or foreign keys.  These operators
state the target tables' rules as filters, so a load can reject a batch
before it writes and a report can list what breaks the declared keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A column rule: ``<name>_null`` when ``max_length`` is None, else ``<name>_too_long``."""

    name: str
    column: Column
    max_length: int | None = None

    @property
    def rule(self) -> str:
        return f"{self.name}_null" if self.max_length is None else f"{self.name}_too_long"

    def broken(self) -> Column:
        """A (rule, length) struct when the row breaks the rule, else NULL."""
        if self.max_length is None:
            return F.when(self.column.isNull(), F.struct(
                F.lit(self.rule).alias("rule"), F.lit(None).cast("int").alias("length")))
        n = F.char_length(self.column)
        return F.when(n > self.max_length, F.struct(
            F.lit(self.rule).alias("rule"), n.cast("int").alias("length")))


def rules_for(not_null: list[str], max_length: dict[str, int],
              columns: dict[str, Column] | None = None) -> list[Rule]:
    """Rules from a table's not-null columns and text limits.

    ``columns`` maps a rule name to the expression it checks, for nested
    inputs such as ``address.city``; by default the name is the column.
    """
    columns = columns or {}
    out = [Rule(c, columns.get(c, F.col(c))) for c in not_null]
    out += [Rule(c, columns.get(c, F.col(c)), n) for c, n in max_length.items()]
    return out


def column_violations(df: DataFrame, rules: list[Rule], carry: list[str | Column]) -> DataFrame:
    """One row per input row and broken rule, carrying ``carry`` plus rule and length."""
    broken = F.filter(F.array(*[r.broken() for r in rules]), lambda x: x.isNotNull())
    return df.select(*carry, F.inline(broken))


def rejection_reason(rules: list[Rule], faultless: str) -> Column:
    """The rules that a row breaks, joined by commas; ``faultless`` for a row set aside with its batch."""
    broken = F.filter(F.array(*[r.broken() for r in rules]), lambda x: x.isNotNull())
    return F.when(F.size(broken) > 0, F.array_join(F.transform(broken, lambda x: x["rule"]), ",")).otherwise(F.lit(faultless))


def any_broken(rules: list[Rule]) -> Column:
    """True when a row breaks at least one rule."""
    cond = F.lit(False)
    for r in rules:
        cond = cond | F.coalesce(r.broken().isNotNull(), F.lit(False))
    return cond


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with ``rows`` and ``variants``.

    ``variants`` counts distinct full rows, NULLs comparing equal.  The count
    is aggregated in two levels (key and row value, then key), so a key held
    by very many rows is still combined map-side.
    """
    others = [c for c in df.columns if c not in keys]
    # A struct of the non-key columns compares NULLs as equal, unlike a
    # multi-column count(DISTINCT ...), which skips rows holding a NULL.
    row_value = F.struct(*[F.col(c) for c in others]) if others else F.lit(0)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_distinct(row_value).cast("long").alias("variants"))
            .where(F.col("rows") >= 2))


def orphan_rows(child: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Child rows whose link columns match no parent row (NULL links included)."""
    right = parent.select(*[F.col(p).alias(f"_p_{p}") for _, p in on]).distinct()
    cond = None
    for c, p in on:
        term = child[c] == right[f"_p_{p}"]
        cond = term if cond is None else cond & term
    return child.join(right, cond, "left_anti")
