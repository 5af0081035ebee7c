"""The whole catalog exploration as one job.

The catalog is prepared once and persisted; every report then reads that
copy instead of re-cleaning the raw input, and each report is stored as a
table ``report_<name>`` in the database.  The job returns one row per
report with its table name and row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marquee.functions.literals import parse_map
from marquee.operators import cleaning, reports, stats
from marquee.operators.nested import distinct_map_keys
from marquee.plans import catalog as cat
from marquee.plans.catalog_reports import CORRELATION_COLUMNS, INVENTORY_NAMES
from marquee.sources.files import read_input
from marquee.sources.schemas import CATALOG, CREDITS, KEYWORDS, LINKS, RATINGS
from marquee.sources.tables import ensure_database, save_table


def _missing(spark: SparkSession, root: str, filtered: DataFrame) -> DataFrame:
    parts = [
        stats.missing_profile(filtered if n == CATALOG else read_input(spark, root, n), n)
        for n in (RATINGS, CATALOG, CREDITS, KEYWORDS, LINKS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _correlations(catalog: DataFrame) -> DataFrame:
    measures = cleaning.with_profit(catalog)
    return stats.correlation_matrix(measures, CORRELATION_COLUMNS)


def explore_catalog_report(
    spark: SparkSession, root: str, database: str = "movies", parallel_reports: int = 4
) -> DataFrame:
    """Inventory, missing values, duplicates, cleaning audit, summaries,
    distributions, correlations and ranked reports, stored as tables."""
    raw = cat.raw_catalog(spark, root)
    filtered = cat.filtered_catalog(raw)
    prepared = cat.prepare_catalog(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps: dict[str, Callable[[], DataFrame]] = {
            "table_inventory": lambda: stats.table_inventory(
                {label: read_input(spark, root, n) for n, label in INVENTORY_NAMES.items()}
            ),
            "missing_value_profile": lambda: _missing(spark, root, filtered),
            "duplicate_groups": lambda: cleaning.duplicate_groups(filtered),
            "duplicate_row_total": lambda: cleaning.duplicate_row_total(filtered),
            "cleaning_audit": lambda: cat.cleaning_audit(raw),
            "collection_map_keys": lambda: distinct_map_keys(prepared, parse_map("belongs_to_collection")),
            "numeric_summary": lambda: stats.numeric_summary(prepared, exact=True),
            "numeric_histograms": lambda: stats.histogram(prepared),
            "runtime_density": lambda: stats.density(prepared, "runtime"),
            "correlation_matrix": lambda: _correlations(prepared),
            "most_voted": lambda: reports.most_voted(prepared),
            "top_by_budget": lambda: reports.with_money_labels(reports.top_by_budget(prepared)),
            "top_by_revenue": lambda: reports.with_money_labels(reports.top_by_revenue(prepared)),
            "biggest_losses": lambda: reports.with_money_labels(
                reports.biggest_losses(prepared), ("budget", "revenue", "profit_loss")
            ),
            "titles_per_year": lambda: reports.titles_per_year(prepared),
            "titles_per_country": lambda: reports.titles_per_country(prepared),
            "titles_per_collection": lambda: reports.titles_per_collection(prepared),
            "genre_frequency": lambda: reports.genre_frequency(prepared),
        }
        ensure_database(spark, database, make_current=False)

        def run(name: str) -> tuple[str, str, int]:
            table = f"report_{name}"
            stored = save_table(steps[name](), database, table)
            return name, f"{database}.{table}", stored.count()

        # The reports are independent; submitting them from a few threads lets
        # the scheduler run small report jobs side by side.
        with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
            done = list(pool.map(run, steps))
        return spark.createDataFrame(done, "report string, table_name string, rows bigint")
    finally:
        prepared.unpersist()
