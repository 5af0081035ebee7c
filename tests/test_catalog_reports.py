"""Catalog reports agree with their check SQL on the test tables,
including the small table set with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from marquee.plans import catalog_reports as cr
from tests.sql_check import assert_same

REPORTS = [
    "table_inventory", "missing_value_profile", "duplicate_groups", "duplicate_row_total",
    "collection_map_keys", "cleaning_audit", "numeric_summary", "numeric_histograms",
    "runtime_density", "correlation_matrix", "title_genres", "title_countries", "title_companies",
    "title_profit", "titles_per_year", "titles_per_country", "titles_per_collection", "genre_frequency",
    "genre_year_counts", "titles_per_company", "keyword_frequency", "most_voted", "top_by_budget",
    "top_by_revenue", "biggest_losses", "money_labels", "yearly_money_totals", "titles_without_credits",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, root, name):
    job = getattr(cr, name)
    assert_same(job(spark, root), root, getattr(cr, name.upper() + "_SQL"))


def test_prepared_catalog_matches_sql(spark, root):
    from marquee.plans.catalog import PREPARED_CATALOG_SQL, prepare_catalog, raw_catalog

    assert_same(prepare_catalog(raw_catalog(spark, root)), root, PREPARED_CATALOG_SQL)
