"""Registration, warehouse, ingest, CSV and upsert jobs: results agree with
check SQL, and reruns change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marquee.sources import current
from tests.sql_check import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, spark, data_dir):
    spark.sql("DROP DATABASE IF EXISTS movies CASCADE")  # registered tables stay as they are
    return os.path.join(data_dir, request.param)


def test_merge_replays_are_no_ops(spark, scratch, root):
    rows = spark.read.parquet(os.path.join(root, "ratings.parquet")).where(
        F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    path = os.path.join(scratch, "current-" + os.path.basename(root))
    current.create(rows.where(F.col("timestamp") < 1262304000), path)
    batch = rows.where(F.col("timestamp") >= 1262304000)
    current.merge(batch, path)
    first = sorted(rows_of(current.read(spark, path))[1])
    current.merge(batch, path)
    assert sorted(rows_of(current.read(spark, path))[1]) == first
    current.compact(spark, path)
    assert sorted(rows_of(current.read(spark, path))[1]) == first


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_appends_and_survives_a_stop(spark, scratch):
    path, schema = os.path.join(scratch, "current-stopped"), "userId int, movieId int, rating float, timestamp long"
    current.upsert(spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, 10)], schema), path)
    before = _files(path)
    current.upsert(spark.createDataFrame([(1, 1, 5.0, 11), (1, 2, 1.0, 9), (2, 1, 2.0, 1)], schema), path)
    assert before < _files(path)
    wanted = [(1, 1, 5.0, 11), (1, 2, 4.0, 10), (2, 1, 2.0, 1)]
    assert sorted(map(tuple, current.read(spark, path).collect())) == wanted
    # A version without its mark of success is one whose writing stopped.
    os.makedirs(os.path.join(path, "version-1"))
    assert sorted(map(tuple, current.read(spark, path).collect())) == wanted
    current.compact(spark, path)
    assert os.path.exists(os.path.join(path, "version-2", "_SUCCESS"))
    assert sorted(map(tuple, current.read(spark, path).collect())) == wanted


def test_a_failed_look_is_no_absent_table(spark):
    with pytest.raises(Exception, match="nowhere"):
        current.upsert(spark.createDataFrame([(1, 1, 3.0, 10)], "userId int, movieId int, rating float, timestamp long"), "nowhere://host/table")
