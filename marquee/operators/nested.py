"""Operators over parsed nested attributes: map keys, map flattening and
list explosion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_map_keys(df: DataFrame, map_col: Column | str) -> DataFrame:
    """Every key that occurs in a map column, one row each (column ``key``)."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return df.select(F.explode(F.map_keys(m)).alias("key")).distinct()


def collect_map_keys(df: DataFrame, map_col: Column | str) -> list[str]:
    """Sorted distinct keys of a map column, brought to the driver: each is to
    become a column of the plan."""
    return sorted(r["key"] for r in distinct_map_keys(df, map_col).collect())


def map_to_columns(df: DataFrame, map_col: Column, keys: Sequence[str]) -> DataFrame:
    """Append one string column per key, NULL where a row lacks the key.

    A key that equals a column's name or an earlier key, in any case, gets the
    first free number behind it: ``name_2``.
    """
    taken, columns = {c.lower() for c in df.columns}, []
    for key in keys:
        names = (key if i == 1 else f"{key}_{i}" for i in range(1, len(taken) + 2))
        name = next(n for n in names if n.lower() not in taken)
        taken.add(name.lower())
        columns.append(map_col.getItem(key).alias(name))
    return df.select("*", *columns)


def explode_list(df: DataFrame, items: Column, keep: Sequence[str], fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per list element with ``keep`` columns and element fields.

    ``fields`` pairs an element field with its output name.  NULL and empty
    lists give no row; an element listed twice gives two rows.
    """
    exploded = df.select(*keep, F.explode(items).alias("_item"))
    return exploded.select(*keep, *[F.col("_item").getField(f).alias(out) for f, out in fields])
