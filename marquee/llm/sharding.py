"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone.  With one
more shard, about one row in that many moves, and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.checkpoints import checkpoint_root


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state, at, jump = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    open_ = np.arange(len(keys))
    while len(open_):
        at[open_] = jump[open_]
        state[open_] = state[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[open_] >> np.uint64(33)).astype(np.float64) + 1)
        jump[open_] = ((at[open_] + 1) * step).astype(np.int64)
        open_ = open_[jump[open_] < shards]
    return at.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a row by its key column; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard, place within the shard, and next shard of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16 (null texts: 16), ``slot`` runs
    from 0 without gaps in each shard, ``grown_shard`` is the shard once there is
    one more.  Rows with equal keys share a shard.  Slots come from counts per
    input partition and shard, so no task holds a whole shard.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
    ).checkpoint()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return (
        rows.withColumn("within", within).join(parts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("offset") + F.col("within")).alias("slot"), "grown_shard")
    )
