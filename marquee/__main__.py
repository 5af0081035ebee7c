"""Run one job: ``python -m marquee JOB ROOT [--output PATH] [--show N]``.

Meant for ``spark-submit``: the session comes from the submit settings.
With ``--output`` the result is written as Parquet (zstd); otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marquee.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Run one marquee job over a folder of inputs.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding movies_metadata, ratings, credits, keywords and links")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marquee-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").option("compression", "zstd").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
