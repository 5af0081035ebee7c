"""Keyword, director and cast reports agree with their check SQL."""

from __future__ import annotations

import os

import pytest

from marquee.plans import credits_reports as cr
from tests.sql_check import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", ["title_keywords", "director_rating_stats", "cast_title_counts"])
def test_report_matches_sql(spark, root, name):
    assert_same(getattr(cr, name)(spark, root), root, getattr(cr, name.upper() + "_SQL"))


def test_names_keep_non_breaking_spaces(spark, data_dir):
    names = [r["name"] for r in cr.cast_title_counts(spark, os.path.join(data_dir, "sf0.1")).collect()]
    assert any("\xa0" in n for n in names if n) and not any("\\x" in n for n in names if n)


def test_pairs_of_titles_are_spread_over_tasks(spark, monkeypatch, capsys):
    import re

    from marquee.operators import credits

    monkeypatch.setattr(credits, "PAIRS", 100)
    rows = [(i, str([{"id": 1, "name": "a"}, {"id": 2 + i % 3, "name": "b"}])) for i in range(60)]
    found = credits.titles_sharing_keywords(spark.createDataFrame(rows, "id long, keywords string"), k=3, frequent=30)
    found.explain()
    spread = re.findall(r"hashpartitioning\(id#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert spread and int(spread[0]) > 12  # 1200 pairs over the rarer keywords, and some more
    got = {(r.id, r.rank): (r.similar_id, r.similarity) for r in found.collect()}
    assert got == {(i, at + 1): (x, 1.0) for i in range(60) for at, x in enumerate([x for x in range(i % 3, 60, 3) if x != i][:3])}
