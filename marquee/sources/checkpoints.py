"""Where jobs cut lineage and keep streaming progress.

The folder comes from the session: the checkpoint folder already set on the
Spark context, else the ``spark.checkpoint.dir`` setting, else, in a local
session only, a folder inside the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _local_folder(spark: SparkSession, name: str) -> str:
    """A folder in the warehouse, for sessions whose executors are on this machine."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set on the context if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = _local_folder(spark, "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and read it back from the session's checkpoint folder.

    Cuts the lineage, survives lost executors and takes less room than
    ``checkpoint()``.  As with any checkpoint, the files stay in that folder.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/{uuid.uuid4()}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def streaming_root(spark: SparkSession) -> str:
    """Folder holding streaming checkpoints and sinks: ``spark.checkpoint.dir``
    when set, else a folder inside the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = _local_folder(spark, "_streams")
    return folder.rstrip("/")
