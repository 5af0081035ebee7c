"""The job table names every job once and the command line runs one."""

from __future__ import annotations

import os

from marquee.__main__ import main
from marquee.jobs import JOBS


def test_job_table_is_complete():
    assert len(JOBS) == 75
    assert all(callable(job) for job in JOBS.values())


def test_command_line_writes_a_result(spark, scratch, data_dir):
    out = os.path.join(scratch, "cli-genres")
    main(["genre_frequency", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
