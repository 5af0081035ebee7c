"""The exploration job stores the same reports the standalone jobs return."""

from __future__ import annotations

import os

from marquee.plans import catalog_reports as cr
from marquee.plans.explore import explore_catalog_report

SAME_AS_JOB = [
    "table_inventory", "missing_value_profile", "duplicate_groups", "duplicate_row_total", "cleaning_audit",
    "collection_map_keys", "numeric_summary", "numeric_histograms", "most_voted", "titles_per_year",
    "titles_per_country", "titles_per_collection", "genre_frequency",
]


def test_stored_reports_equal_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    summary = {r["report"]: r for r in explore_catalog_report(spark, root).collect()}
    assert len(summary) == 18
    for name in SAME_AS_JOB:
        stored = spark.table(summary[name]["table_name"])
        assert stored.count() == summary[name]["rows"]
        job = getattr(cr, name)(spark, root)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, job.collect())), name
    losses = spark.table(summary["biggest_losses"]["table_name"])
    assert {"budget_label", "revenue_label", "profit_loss_label"} <= set(losses.columns)
