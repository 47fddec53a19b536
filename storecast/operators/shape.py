"""Reshaping nested rows, and dealing rows out to tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.session import default_parallelism


def _leaves(schema: T.StructType, prefix: list[str]):
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Every leaf of every struct column as its own column, named by its path.

    ``address.geo.lat`` becomes a column named ``address.geo.lat`` (with the
    default separator); arrays and maps stay whole, as one column each.  It
    is a single projection, so only the leaves a later step uses are read.
    """
    cols = []
    for path in _leaves(df.schema, []):
        c = F.col(path[0])
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def deal_rows(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = 1_000_000) -> DataFrame:
    """``df`` dealt by ``keys`` over one task per ``rows_per_task`` of its about ``rows`` rows.

    Distinct counts within the keys then need memory for one task's rows,
    however many rows there are.
    """
    return df.repartition(max(default_parallelism(df.sparkSession), math.ceil(rows / rows_per_task)), *keys)
