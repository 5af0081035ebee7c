"""Physical plans stay in the JVM and keep top-k inside the plan."""

from __future__ import annotations

import os

import pytest

from marquee.plans import catalog_reports as cr
from marquee.plans import credits_reports as people
from marquee.plans import ratings_reports as rr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    (cr, "cleaning_audit"), (cr, "missing_value_profile"), (cr, "duplicate_groups"), (cr, "collection_map_keys"),
    (cr, "numeric_summary_approx"), (cr, "title_genres"), (cr, "title_countries"), (cr, "title_companies"),
    (cr, "titles_per_year"), (cr, "titles_per_country"), (cr, "titles_per_collection"), (cr, "genre_frequency"),
    (cr, "keyword_frequency"), (cr, "most_voted"), (cr, "top_by_budget"), (cr, "top_by_revenue"),
    (cr, "biggest_losses"), (cr, "money_labels"), (cr, "yearly_money_totals"), (cr, "titles_without_credits"),
    (rr, "repeated_ratings"), (rr, "latest_rating_per_pair"), (rr, "movie_rating_stats"), (rr, "top_rated_movies"),
    (rr, "dangling_ratings"), (rr, "ratings_with_titles"), (rr, "genre_rating_stats"), (rr, "rating_vote_agreement"),
    (rr, "rating_id_coverage"), (rr, "user_genre_affinity"), (people, "title_keywords"),
    (people, "director_rating_stats"), (people, "cast_title_counts"),
]

TOP_K = {"most_voted", "top_by_budget", "top_by_revenue", "biggest_losses", "titles_per_collection", "top_rated_movies"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_plan(spark, data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES), plan
    if name in TOP_K:
        assert "TakeOrderedAndProject" in plan, plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = rr.latest_rating_per_pair(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    genres = cr.genre_frequency(spark, os.path.join(data_dir, "sf0.01"))
    scan = [line for line in plan_text(genres).splitlines() if "FileScan parquet" in line][0]
    assert "homepage" not in scan and "tagline" not in scan
