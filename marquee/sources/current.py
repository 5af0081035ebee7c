"""A table of current values per key, kept up to date by appending batches.

A merge appends the latest rows of its batch as new files and touches no stored
one; reading takes the latest row per key.  So a merge costs what its batch costs,
one that stops at any point loses nothing, and a replayed batch changes nothing.
``compact`` writes the latest rows as a new version, which readers use once it is
complete.  Older versions stay for readers that still hold them; delete them when
none does.  One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ratings import latest_per_pair

KEYS = ("userId", "movieId")
ORDER = ("timestamp", "rating")


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> DataFrame:
    """One row per key: the largest ``order`` tuple wins (NULL lowest)."""
    if set(df.columns) == set(keys):
        return df.distinct()
    if tuple(order) == ORDER and set(df.columns) == set(keys) | set(ORDER):
        return latest_per_pair(df, keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *rest)).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])


def _versions(spark: SparkSession, path: str, marker: str = "") -> list[int]:
    """Numbers of the versions at ``path``, ascending; with ``marker``, of those that hold that file."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*{marker}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [(f.getPath().getParent() if marker else f.getPath()).getName() for f in found]
    return sorted(int(name.removeprefix("version-")) for name in folders)


def _current(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version; None before the first.  Errors of
    the store are raised, so that a failed look never passes for an absent table."""
    complete = _versions(spark, path, "/_SUCCESS")
    return f"{path.rstrip('/')}/version-{complete[-1]}" if complete else None


def create(rows: DataFrame, path: str, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> None:
    """Store the latest row per key of ``rows`` as a new version of the table."""
    number = max(_versions(rows.sparkSession, path), default=-1) + 1
    latest_per_key(rows, keys, order).write.parquet(f"{path.rstrip('/')}/version-{number}")


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been stored at ``path``."""
    return _current(spark, path) is not None


def merge(updates: DataFrame, path: str, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> None:
    """Merge ``updates`` into the table at ``path`` by key: a row replaces the
    stored one when its ``order`` tuple is larger (for ratings: a larger
    timestamp, or an equal one with a larger rating); new keys are inserted."""
    folder = _current(updates.sparkSession, path)
    if folder is None:
        raise FileNotFoundError(path)
    latest_per_key(updates, keys, order).write.mode("append").parquet(folder)


def upsert(updates: DataFrame, path: str, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> None:
    """Create the table from ``updates`` if absent, else merge them in."""
    write = merge if exists(updates.sparkSession, path) else create
    write(updates, path, keys, order)


def read(spark: SparkSession, path: str, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> DataFrame:
    """The latest row of each key in the table at ``path``."""
    folder = _current(spark, path)
    if folder is None:
        raise FileNotFoundError(path)
    return latest_per_key(spark.read.parquet(folder), keys, order)


def compact(spark: SparkSession, path: str, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER) -> None:
    """Write the latest row of each key as a new version, in few files."""
    create(read(spark, path, keys, order), path, keys, order)
