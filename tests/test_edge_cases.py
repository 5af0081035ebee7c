"""Small hand-built inputs with the awkward cases each operator must handle."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions.literals import GENRES, joined_names, parse_list, parse_map
from marquee.functions.money import money_label
from marquee.functions.values import release_year, to_bigint, whole_number
from marquee.operators import cleaning, ratings, reports, stats
from marquee.sources.files import read_csv, write_csv


def test_literal_parsing(spark):
    rows = [
        ("{'id': 1, 'name': 'A', 'poster_path': None}",),
        ("{'id': 2, 'name': \"O'Neil\", 'note': 'None inside text'}",),
        ("{'id': 3, 'name': 'x\\xa0y', 'flag': True, 'off': False}",),
        ("0.5",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "s string").select(parse_map("s").alias("m"))
    got = [r["m"] for r in df.collect()]
    assert got[0] == {"id": "1", "name": "A", "poster_path": None}
    assert got[1]["name"] == "O'Neil" and got[1]["note"] == "None inside text"
    assert got[2]["name"] == "x y" and got[2]["flag"] == "true" and got[2]["off"] == "false"
    assert got[3] is None and got[4] is None


def test_joined_names(spark):
    rows = [(None,), ("[]",), ("[{'id': 1}, {'id': 2, 'name': 'B'}, {'id': 3, 'name': None}]",), ("[{'id': 1, 'name': 'A'}, {'id': 2, 'name': 'A'}]",)]
    df = spark.createDataFrame(rows, "s string").select(joined_names(parse_list("s", GENRES)).alias("v"))
    assert [r["v"] for r in df.collect()] == [None, "", "B", "A,A"]


def test_casts_and_dates(spark):
    df = spark.createDataFrame([("3000000000",), ("/x.jpg",), ("12.7",), ("-12.7",), (None,)], "b string")
    assert [r[0] for r in df.select(to_bigint("b")).collect()] == [3000000000, None, 12, -12, None]
    ids = spark.createDataFrame([("123",), ("1998-03-01",), ("12.0",), (" 7 ",)], "i string")
    assert [r[0] for r in ids.select(whole_number("i")).collect()] == [123, None, None, 7]
    dates = spark.createDataFrame([("2001-02-03",), ("2001-02-30",), ("2001-2-3",), ("1",), (None,)], "d string")
    assert [r[0] for r in dates.select(release_year("d")).collect()] == [2001, None, None, None, None]


def test_money_labels(spark):
    df = spark.createDataFrame([(2500,), (999999,), (1250000,), (-5000000,), (1350000,), (None,)], "x bigint")
    assert [r[0] for r in df.select(money_label("x")).collect()] == ["$2K", "$1000K", "$1.2M", "$-5000K", "$1.4M", None]


def test_cleaning_rules(spark):
    schema = "id string, genres string, production_companies string, production_countries string"
    df = spark.createDataFrame(
        [("82663", "[]", "[]", "[]"), ("5", "[]", "[ ]", None), (None, "[]", "[]", "[]"), ("6", "[]", "[ ]", "[]")], schema
    )
    kept = cleaning.fill_empty_lists(cleaning.require_present(cleaning.exclude_ids(df))).collect()
    assert len(kept) == 1 and kept[0]["id"] == "6"
    assert kept[0]["genres"].startswith("[{'id': 0") and kept[0]["production_companies"] == "[ ]"


def test_duplicates_and_dedup(spark):
    schema = "imdb_id string, title string, release_date string, overview string, vote_count int, tag string"
    rows = [
        ("a", "T", "2000-01-01", None, 5, "low"), ("a", "T", "2000-01-01", None, 9, "high"), ("a", "T", "2000-01-01", None, None, "null"),
        ("b", "U", None, "o", 1, "x"), ("b", "U", None, "o", 1, "x"),
        ("c", "V", "2000-01-01", "p", 3, "only"),
    ]
    df = spark.createDataFrame(rows, schema)
    groups = {r["imdb_id"]: r["count"] for r in cleaning.duplicate_groups(df).collect()}
    assert groups == {"a": 3, "b": 2}
    assert cleaning.duplicate_row_total(df).first()["total"] == 5
    kept = cleaning.deduplicate(df, prefer=[F.col("vote_count")]).collect()
    assert sorted(r["tag"] for r in kept) == ["high", "only", "x"]
    none = df.where(F.col("imdb_id") == "c")
    assert cleaning.duplicate_row_total(none).first()["total"] is None


def test_exact_quartiles_are_data_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "runtime double")
    row = stats.numeric_summary(df, ["runtime"]).first()
    assert (row["count"], row["min"], row["p25"], row["p75"], row["max"]) == (4, 1.0, 1.0, 3.0, 4.0)


def test_order_statistics_against_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(10, 3, 4000), np.full(500, 7.0), [1e12, -3.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "budget double")
    row = stats.numeric_summary(df, ["budget"]).first()
    s = np.sort(values)
    n = len(s)
    assert row["p25"] == s[math.ceil(n / 4) - 1] and row["p75"] == s[math.ceil(3 * n / 4) - 1]
    approx = stats.numeric_summary(df, ["budget"], exact=False).first()
    pos = np.searchsorted(s, approx["p25"])
    assert abs(pos - (math.ceil(n / 4) - 1)) <= 0.01 * n + 1


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 3.0, 10.0]] + [(None,)], "runtime double")
    rows = stats.histogram(df, ["runtime"]).orderBy("bin").collect()
    assert sum(r["count"] for r in rows) == 5 and rows[-1]["count"] >= 1 and rows[-1]["hi"] == 10.0
    values = np.array([0.0, 1.0, 2.0, 3.0, 10.0])
    counts, edges = np.histogram(values, bins=len(rows))
    assert [r["count"] for r in rows] == list(counts)
    const = spark.createDataFrame([(5.0,), (5.0,)], "runtime double")
    assert [(r["bin"], r["count"]) for r in stats.histogram(const, ["runtime"]).collect()] == [(1, 2)]
    empty = spark.createDataFrame([(None,)], "runtime double")
    assert stats.histogram(empty, ["runtime"]).count() == 0


def test_density_against_numpy(spark):
    values = [60.0, 90.0, 90.0, 95.0, 120.0, 0.0, 150.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "runtime double")
    got = sorted((r["x"], r["density"]) for r in stats.density(df, "runtime").collect())
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** (-1 / 5)
    xs = v.min() + np.arange(200) * (v.max() - v.min()) / 199
    want = [np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * np.sqrt(2 * np.pi)) for x in xs]
    assert [x for x, _ in got] == pytest.approx(list(xs))
    assert [d for _, d in got] == pytest.approx(want, rel=1e-9)
    assert stats.density(spark.createDataFrame([(5.0,), (5.0,)], "runtime double"), "runtime").count() == 0


def test_correlations(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, 5.9, 7.0), (None, 1.0, 7.0), (4.0, 8.2, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["a"], x["b"]): x["r"] for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    kept = np.array([row for row in rows if row[0] is not None])
    assert r[("a", "b")] == pytest.approx(np.corrcoef(kept[:, 0], kept[:, 1])[0, 1])
    assert r[("a", "a")] == pytest.approx(1.0) and r[("a", "c")] is None and r[("c", "c")] is None
    assert len(r) == 9


def test_titles_per_year_counts_bad_dates_as_zero(spark):
    df = spark.createDataFrame([(None,), ("1",), ("2001-02-30",), ("2001-02-03",)], "release_date string")
    assert dict(reports.titles_per_year(df).collect()) == {0: 2, 2001: 1}


def test_biggest_losses_needs_revenue(spark):
    df = spark.createDataFrame(
        [("1", "a", 0, 9), ("2", "b", 5, None), ("3", "c", 5, 5), ("4", "d", 5, 9)],
        "id_ori string, original_title string, revenue bigint, budget bigint",
    )
    rows = reports.biggest_losses(df).collect()
    assert [(r["id_ori"], r["profit_loss"]) for r in rows] == [("4", -4)]


def test_rating_validation_reasons(spark):
    # Made-up rating rows covering each rejection reason.
    rows = [(1, 1, 4.5, 0), (1, 1, None, 0), (1, 1, float("nan"), 0), (1, 1, 6.0, 0), (1, 1, 3.25, 0), (2**32, 1, 4.0, 0), (0, 1, 4.0, 0)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating float, timestamp bigint")
    reasons = [r["reason"] for r in ratings.validate(df).collect()]
    assert reasons == [None, "null_rating", "null_rating", "bad_rating", "bad_rating", "bad_id", "bad_id"]


def test_latest_rating_ignores_arrival_order(spark):
    rows = [(1, 1, 3.0, 20), (1, 1, 5.0, 10), (1, 1, 2.0, 20), (1, 1, 3.0, 20), (2, 1, 1.0, 5)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating float, timestamp bigint")
    got = {(r["userId"], r["movieId"]): (r["rating"], r["timestamp"]) for r in ratings.latest_per_pair(df).collect()}
    assert got == {(1, 1): (3.0, 20), (2, 1): (1.0, 5)}


def test_csv_round_trip_keeps_awkward_cells(spark, scratch):
    # Made-up cells: commas, both quote styles, line breaks, blanks, empty text and NULL.
    rows = [("a, b", 'say "hi"', "line1\nline2", " padded ", "", None), ("é 日本", "it's", "\r\n", "x", None, "")]
    schema = "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string"
    df = spark.createDataFrame(rows, schema)
    path = scratch + "/csv-edge"
    write_csv(df, path, mode="overwrite")
    back = read_csv(spark, path, schema=schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_literal_parser_round_trips_python_repr(spark):
    import ast
    import random

    from marquee.functions.literals import list_of

    rng = random.Random(11)
    alphabet = ["a", "Z", " ", "'", '"', ",", ":", "{", "}", "[", "]", "é", "日", "\xa0", "None", "True", "\\"]

    def text():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))

    def value():
        return rng.choice([None, True, False, rng.randint(-5, 10**6), text(), text()])

    # Made-up nested cells in the shape the catalog uses: lists of small records.
    cells = []
    for _ in range(400):
        items = [{"id": value(), "name": value()} for _ in range(rng.randint(0, 4))]
        cells.append(repr(items))
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = [r["v"] for r in df.select(parse_list("s", list_of("id", "name")).alias("v")).collect()]

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    for cell, parsed in zip(cells, got):
        want = [(as_text(d["id"]), as_text(d["name"])) for d in ast.literal_eval(cell)]
        assert parsed is not None, cell
        assert [(e["id"], e["name"]) for e in parsed] == want, cell


def test_bucket_refinement_finds_exact_ranks(spark):
    from marquee.operators.stats import _basic_bounds, _long_values, order_statistics

    rng = np.random.default_rng(5)
    budget = np.concatenate([rng.lognormal(12, 4, 3000), np.full(700, 5e6), [0.0, -1e9, 3e15]])
    runtime = np.concatenate([rng.integers(0, 200, 2500).astype(float), [1e-300, 7.5]])
    rows = [(float(b), float(runtime[i]) if i < len(runtime) else None) for i, b in enumerate(budget)]
    df = spark.createDataFrame(rows, "budget double, runtime double")
    values = _long_values(df, ["budget", "runtime"])
    bounds = _basic_bounds(values)
    targets = {"budget": [1, 2, 700, 1851, 3000, len(budget)], "runtime": [1, 626, 1251, 1877, len(runtime)]}
    # Few buckets force several refinement passes.
    got = order_statistics(values, targets, bounds, buckets=8)
    sb, sr = np.sort(budget), np.sort(runtime)
    for r in targets["budget"]:
        assert got[("budget", r)] == sb[r - 1]
    for r in targets["runtime"]:
        assert got[("runtime", r)] == sr[r - 1]


def test_refinement_handles_ranges_too_narrow_to_split(spark):
    from marquee.operators.stats import _basic_bounds, _long_values, order_statistics

    tiny = [5e-324 * k for k in range(1, 40)]
    df = spark.createDataFrame([(v,) for v in tiny], "runtime double")
    values = _long_values(df, ["runtime"])
    got = order_statistics(values, {"runtime": [1, 20, 39]}, _basic_bounds(values), buckets=8)
    assert [got[("runtime", r)] for r in (1, 20, 39)] == [tiny[0], tiny[19], tiny[38]]


def test_refinement_spans_infinite_and_huge_values(spark):
    from marquee.operators.stats import _basic_bounds, _long_values, order_statistics

    inf = float("inf")
    runtime = [-inf, -inf, -1.7e308, -3.0, 0.0, 1e-300, 2.0, 2.0, 1.7e308, inf]
    budget = [inf] * 10
    df = spark.createDataFrame(list(zip(runtime, budget)), "runtime double, budget double")
    values = _long_values(df, ["runtime", "budget"])
    ranks = list(range(1, 11))
    got = order_statistics(values, {"runtime": ranks, "budget": ranks}, _basic_bounds(values), buckets=8)
    assert [got[("runtime", r)] for r in ranks] == runtime
    assert [got[("budget", r)] for r in ranks] == budget


def test_csv_reader_multiple_files_short_rows_and_quotes(spark, scratch):
    import os

    # Made-up CSV files: each has a header; one field holds a comma, a doubled
    # quote and a line break; one row is short.
    folder = os.path.join(scratch, "csv-two-files")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('id,text,n\n1,"a, ""b""\nc",5\n2,short\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("id,text,n\n3,plain,7\n")
    rows = sorted(tuple(r) for r in read_csv(spark, folder, schema="id int, text string, n int").collect())
    assert rows == [(1, 'a, "b"\nc', 5), (2, "short", None), (3, "plain", 7)]
    inferred = read_csv(spark, folder)
    assert dict(inferred.dtypes)["id"] == "int" and inferred.count() == 3


def test_many_and_clashing_map_keys_become_columns(spark):
    from pyspark.sql import functions as F

    from marquee.operators.nested import collect_map_keys, map_to_columns

    df = spark.range(1).select("id", F.expr("map_from_arrays(transform(sequence(1, 1001), x -> concat('k', x)), transform(sequence(1, 1001), x -> 'v'))").alias("m"))
    assert len(collect_map_keys(df, "m")) == 1001
    clash = spark.sql("SELECT 'x' AS title, map('name', '1', 'Name', '2', 'title', '3') AS m")
    row = map_to_columns(clash, F.col("m"), ["Name", "name", "title"]).first()
    assert (row["title"], row["Name"], row["name_2"], row["title_2"]) == ("x", "2", "1", "3")


def test_numbers_truncate_and_lists_must_be_lists(spark):
    from marquee.functions.literals import parse_list
    from marquee.functions.values import to_bigint

    texts = ["12.9999999", "-12.9999999999999999999999", "7", "1e3", "x", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", to_bigint("t").alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == [12, -12, 7, 1000, None, None]
    cells = ["[{'id': 1, 'name': 'A'}]", "{'id': 1, 'name': 'A'}", "[{'id': 1, 'name': 'A'}] junk", " [] "]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(cells)], "i int, t string").select("i", parse_list("t").alias("v")).orderBy("i").collect()
    assert [None if r.v is None else len(r.v) for r in got] == [1, None, None, 0]


def test_eight_digit_escapes(spark):
    cells = [r"[{'id': 1, 'name': 'a\U000e0001b\U0001F600'}]", r"[{'id': 1, 'name': 'a\\U0001F600'}]", r"[{'id': None, 'name': '\U00110000'}]"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(cells)], "i int, t string").select("i", parse_list("t").alias("v")).orderBy("i").collect()
    assert [r.v[0].name for r in got] == ["a\U000e0001b\U0001f600", r"a\U0001F600", "U00110000"]


def test_constant_columns_have_no_density_and_no_correlation(spark):
    from pyspark.sql import functions as F

    from marquee.operators.stats import correlation_matrix, density

    df = spark.range(10).select(F.lit(0.1).alias("a"), F.col("id").cast("double").alias("b"))
    assert density(df, "a").count() == 0
    assert {(r.a, r.b): r.r is None for r in correlation_matrix(df, ["a", "b"]).collect()} == {("a", "a"): True, ("a", "b"): True, ("b", "a"): True, ("b", "b"): False}


def test_text_behind_a_literal_makes_it_null(spark):
    from marquee.functions.literals import parse_list, parse_map

    cells = ["{'name': 'a'}", "{'name': 'a'} junk", "{'name': 'a'}} junk", "[{'name': 'a'}]", "[{'name': 'a'}] junk]", "[{'name': 'a'}], [{'name': 'b'}]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cells)], "i int, t string")
    rows = df.select("i", parse_map("t").alias("m"), parse_list("t").alias("l")).orderBy("i").collect()
    assert [r.m for r in rows] == [{"name": "a"}] + [None] * 7
    assert [r.l and [x.name for x in r.l] for r in rows] == [None] * 3 + [["a"]] + [None] * 4


def test_other_collection_keys_come_last(spark):
    from marquee.plans.catalog import prepare_catalog
    from marquee.sources.schemas import raw_catalog_schema

    # A made-up title whose collection has a key that differs from a usual one only in case.
    cells = {"id": "1", "genres": "[]", "production_companies": "[]", "production_countries": "[]", "belongs_to_collection": "{'slug': 's', 'Name': 'x', 'name': 'Trilogy'}"}
    schema = raw_catalog_schema()
    out = prepare_catalog(spark.createDataFrame([tuple(cells.get(f) for f in schema.fieldNames())], schema))
    assert out.columns[-9:] == ["backdrop_path", "id", "name", "poster_path", "production_companies_values", "production_countries_values", "genres_value", "Name_2", "slug"]
    row = out.first()
    assert (row["name"], row["Name_2"], row["slug"], row["backdrop_path"]) == ("Trilogy", "x", "s", None)


def test_regression_against_numpy(spark):
    import numpy as np
    import pytest
    from marquee.operators.stats import least_squares

    rng = np.random.default_rng(0)
    x = rng.normal([1e8, 5.0], [3e7, 1.0], (50, 2))
    y = 7e6 + x @ [2.5, 1e6] + rng.normal(0, 1e6, 50)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double")
    rows = least_squares(df, "y", ["a", "b"]).collect()
    want, rest, *_ = np.linalg.lstsq(np.column_stack([np.ones(50), x]), y)
    assert [r.coefficient for r in rows] == pytest.approx(list(want), rel=1e-6)
    assert rows[0].r_squared == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum()) and rows[0].titles == 50
    for bad in (df.withColumn("b", df.a * 2), df.limit(2), df.limit(0)):
        assert {(r.coefficient, r.r_squared) for r in least_squares(bad, "y", ["a", "b"]).collect()} == {(None, None)}


def test_titles_meet_over_frequent_keywords(spark):
    import random

    from marquee.operators.credits import titles_sharing_keywords

    rng = random.Random(5)
    sets = {i: {w for w in range(12) if rng.random() < (0.6 if w < 3 else 0.1)} for i in range(60)}
    rows = [(i, str([{"id": w, "name": f"k{w}"} for w in words])) for i, words in sets.items()] + [(1, str([{"id": w, "name": ""} for w in sets[1]])), (None, "[]"), (99, "junk")]
    got = titles_sharing_keywords(spark.createDataFrame(rows, "id long, keywords string"), k=4, frequent=8).collect()
    want = []
    for i, a in sets.items():
        near = sorted((-len(a & b) / len(a | b), j, len(a & b)) for j, b in sets.items() if i != j and a & b)
        want += [(i, at + 1, j, shared, -score) for at, (score, j, shared) in enumerate(near[:4])]
    assert sorted(map(tuple, got)) == want
