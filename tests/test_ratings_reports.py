"""Rating analytics agree with their check SQL on the test tables."""

from __future__ import annotations

import os
import re

import pytest

from marquee.plans import ratings_reports as rr
from tests.sql_check import assert_same

JOBS = [
    "repeated_ratings", "latest_rating_per_pair", "rating_value_histogram", "ratings_per_year",
    "movie_rating_stats", "user_activity_stats", "top_rated_movies", "dangling_ratings",
    "ratings_with_titles", "genre_rating_stats", "rating_vote_agreement", "rating_id_coverage",
    "user_genre_affinity",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, root, name):
    assert_same(getattr(rr, name)(spark, root), root, getattr(rr, name.upper() + "_SQL"))


def test_ratings_are_dealt_before_titles_are_counted(spark, monkeypatch):
    from marquee.operators import ratings

    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("id % 40 AS userId", "id % 7 AS movieId", "CAST(id % 5 AS float) AS rating", "id AS timestamp")
    got = ratings.movie_rating_stats(rows)
    assert re.search(r"Exchange hashpartitioning\(movieId\S+ userId\S+ 40\), REPARTITION", got._jdf.queryExecution().executedPlan().toString())
    assert {(r.movieId, r.ratings, r.users) for r in got.collect()} == {(m, len(range(m, 400, 7)), len({i % 40 for i in range(m, 400, 7)})) for m in range(7)}
