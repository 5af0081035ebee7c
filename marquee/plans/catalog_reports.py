"""Exploration of the catalog and its companion inputs, one job per report.

Each job reads the raw inputs under ``root``, prepares the catalog lazily
(key discovery is skipped unless collection columns are needed) and returns
the report.  Floating statistics that depend on summation order are rounded
to 9 decimals so reruns and other engines agree on every digit shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, joins, reports, stats
from marquee.operators.nested import distinct_map_keys
from marquee.functions.literals import parse_map
from marquee.functions.values import is_number
from marquee.plans import catalog as cat
from marquee.sources.files import read_input
from marquee.sources.schemas import CATALOG, CREDITS, KEYWORDS, LINKS, RATINGS

DIGITS = 9

# File names under which the inventory reports each input.
INVENTORY_NAMES = {
    CREDITS: "Credits.csv",
    KEYWORDS: "Keywords.csv",
    LINKS: "links.csv",
    CATALOG: "Movies_metadata.csv",
    RATINGS: "Ratings.csv",
}

CORRELATION_COLUMNS = ("budget", "popularity", "revenue", "runtime", "vote_average", "vote_count", "profit_loss")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_for_reports(spark, root)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    return stats.table_inventory({INVENTORY_NAMES[n]: read_input(spark, root, n) for n in INVENTORY_NAMES})


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column of each input; the catalog after its first
    cleaning filters."""
    parts = []
    for name in (RATINGS, CATALOG, CREDITS, KEYWORDS, LINKS):
        df = read_input(spark, root, name)
        if name == CATALOG:
            df = cat.filtered_catalog(df)
        parts.append(stats.missing_profile(df, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duplicate_groups(cat.filtered_catalog(cat.raw_catalog(spark, root)))


def duplicate_row_total(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duplicate_row_total(cat.filtered_catalog(cat.raw_catalog(spark, root)))


def collection_map_keys(spark: SparkSession, root: str) -> DataFrame:
    deduped = cat.deduplicated_catalog(cat.raw_catalog(spark, root))
    return distinct_map_keys(deduped, parse_map("belongs_to_collection"))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return cat.cleaning_audit(cat.raw_catalog(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.numeric_summary(_catalog(spark, root), exact=True)


def numeric_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.numeric_summary(_catalog(spark, root), exact=False)


def numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(_catalog(spark, root))


def runtime_density(spark: SparkSession, root: str) -> DataFrame:
    return stats.density(_catalog(spark, root), "runtime", 200)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r among the six measures and profit over titles complete in
    all of them (profit is never NULL, so completeness rests on the six)."""
    measures = cleaning.with_profit(_catalog(spark, root))
    out = stats.correlation_matrix(measures, CORRELATION_COLUMNS)
    return out.select("a", "b", F.round("r", DIGITS).alias("r"))


def revenue_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Linear regression of revenue over titles with known money and complete measures."""
    terms = ["budget", "popularity", "runtime", "vote_average", "vote_count"]
    known = _catalog(spark, root).where("revenue > 0 AND budget > 0")
    for term in terms[1:]:
        known = known.where(is_number(F.col(term).cast("double")))
    return stats.least_squares(known, "revenue", terms)


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    return reports.title_genres(_catalog(spark, root))


def title_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.title_countries(_catalog(spark, root))


def title_companies(spark: SparkSession, root: str) -> DataFrame:
    return reports.title_companies(_catalog(spark, root))


def title_profit(spark: SparkSession, root: str) -> DataFrame:
    return reports.title_profit(_catalog(spark, root))


def titles_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.titles_per_year(_catalog(spark, root))


def titles_per_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.titles_per_country(_catalog(spark, root))


def titles_per_collection(spark: SparkSession, root: str) -> DataFrame:
    return reports.titles_per_collection(_catalog(spark, root), 20)


def genre_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_frequency(_catalog(spark, root))


def genre_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_year_counts(_catalog(spark, root))


def titles_per_company(spark: SparkSession, root: str) -> DataFrame:
    return reports.titles_per_company(_catalog(spark, root))


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.keyword_frequency(read_input(spark, root, KEYWORDS))


def most_voted(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_voted(_catalog(spark, root), 21)


def top_by_budget(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_by_budget(_catalog(spark, root), 10)


def top_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_by_revenue(_catalog(spark, root), 10)


def biggest_losses(spark: SparkSession, root: str) -> DataFrame:
    return reports.biggest_losses(_catalog(spark, root), 10)


def money_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.money_labels(_catalog(spark, root))


def yearly_money_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_money_totals(_catalog(spark, root))


def titles_without_credits(spark: SparkSession, root: str) -> DataFrame:
    return joins.titles_without_credits(_catalog(spark, root), read_input(spark, root, CREDITS))


def prepare_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the catalog and store it as ``movies.clean_catalog``."""
    return cat.prepare_catalog_table(spark, root)




# Check SQL (DuckDB dialect) for the reports above, over the raw inputs
# registered under their names.  Each states its report independently of the
# Spark code and is compared with it in the tests.

_CATALOG = f"catalog AS ({cat.PREPARED_CATALOG_SQL})"
_FILTERED = f"filtered AS ({cat.FILTERED_CATALOG_SQL})"
_WHOLE_ID = "CASE WHEN regexp_full_match(trim(id_ori), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_ori) AS BIGINT) END"
_YEAR_OR_ZERO = (
    "CAST(coalesce(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN year(try_strptime(release_date, '%Y-%m-%d')) END, 0) AS INTEGER)"
)
_ID_ORDER = f"{_WHOLE_ID} ASC NULLS LAST, original_title ASC NULLS LAST, id_ori ASC NULLS LAST"


def _entries(cell: str, fields: tuple[str, ...], keep: str) -> str:
    return f"SELECT {keep}, unnest({cat.sql_literal_list(cell, fields)}) AS e FROM catalog"


_INPUT_COLUMNS = {
    "ratings": [("userId", False), ("movieId", False), ("rating", True), ("timestamp", False)],
    "movies_metadata": [
        ("adult", False), ("belongs_to_collection", False), ("budget", False), ("genres", False),
        ("homepage", False), ("id", False), ("imdb_id", False), ("original_language", False),
        ("original_title", False), ("overview", False), ("popularity", False), ("poster_path", False),
        ("production_companies", False), ("production_countries", False), ("release_date", False),
        ("revenue", True), ("runtime", True), ("spoken_languages", False), ("status", False),
        ("tagline", False), ("title", False), ("vote_average", True), ("vote_count", False),
    ],
    "credits": [("casts", False), ("crew", False), ("id", False)],
    "keywords": [("id", False), ("keywords", False)],
    "links": [("movieId", False), ("imdbId", False), ("tmdbId", False)],
}


def _missing_sql() -> str:
    parts = []
    for table, cols in _INPUT_COLUMNS.items():
        source = "filtered" if table == "movies_metadata" else table
        for c, is_float in cols:
            cond = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if is_float else "")
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing FROM {source}"
            )
    return f"WITH {_FILTERED}\n" + "\nUNION ALL ".join(parts)


def _long_values_sql(cols: tuple[str, ...]) -> str:
    selects = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM catalog" for c in cols
    )
    return f"long AS (SELECT * FROM ({selects}) WHERE value IS NOT NULL AND NOT isnan(value))"


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS fileName, CAST(count(*) AS INTEGER) AS fileCount, CAST({n} AS INTEGER) AS noOfColumns FROM {t}"
    for label, t, n in [
        ("Credits.csv", "credits", 3), ("Keywords.csv", "keywords", 2), ("links.csv", "links", 3),
        ("Movies_metadata.csv", "movies_metadata", 24), ("Ratings.csv", "ratings", 4),
    ]
)

MISSING_VALUE_PROFILE_SQL = _missing_sql()

DUPLICATE_GROUPS_SQL = f"""
WITH {_FILTERED}
SELECT imdb_id, title, release_date, overview, count(*) AS count
FROM filtered GROUP BY imdb_id, title, release_date, overview HAVING count(*) > 1
"""

DUPLICATE_ROW_TOTAL_SQL = f"SELECT CAST(sum(count) AS BIGINT) AS total FROM ({DUPLICATE_GROUPS_SQL})"

COLLECTION_MAP_KEYS_SQL = f"""
WITH {_CATALOG}
SELECT DISTINCT unnest(regexp_extract_all(belongs_to_collection, '[{{,]\\s*''([^'']*)'': ', 1)) AS key
FROM catalog WHERE regexp_full_match(belongs_to_collection, '\\s*\\{{.*\\}}\\s*')
"""

CLEANING_AUDIT_SQL = """
WITH flagged AS (
  SELECT *, (id IS NULL OR id IN ('82663', '162372', '215848')) AS listed,
    (genres IS NULL OR production_companies IS NULL OR production_countries IS NULL) AS missing
  FROM movies_metadata
), present AS (SELECT * FROM flagged WHERE NOT listed AND NOT missing),
groups AS (SELECT count(*) AS n FROM present GROUP BY imdb_id, title, release_date, overview)
SELECT 'excluded_ids' AS rule, CAST(count(*) FILTER (WHERE listed) AS BIGINT) AS rows FROM flagged
UNION ALL SELECT 'missing_nested', count(*) FILTER (WHERE NOT listed AND missing) FROM flagged
UNION ALL SELECT 'empty_genres', count(*) FILTER (WHERE genres = '[]') FROM present
UNION ALL SELECT 'empty_companies', count(*) FILTER (WHERE production_companies = '[]') FROM present
UNION ALL SELECT 'empty_countries', count(*) FILTER (WHERE production_countries = '[]') FROM present
UNION ALL SELECT 'budget_unparsed', count(*) FILTER (
  WHERE budget IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(budget AS DECIMAL(38, 6))) AS BIGINT) IS NULL) FROM present
UNION ALL SELECT 'revenue_unparsed', count(*) FILTER (
  WHERE revenue IS NOT NULL AND TRY_CAST(trunc(revenue) AS BIGINT) IS NULL) FROM present
UNION ALL SELECT 'popularity_unparsed', count(*) FILTER (
  WHERE popularity IS NOT NULL AND TRY_CAST(popularity AS FLOAT) IS NULL) FROM present
UNION ALL SELECT 'duplicates_removed', coalesce(sum(n - 1), 0) FROM groups
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {_CATALOG}, {_long_values_sql(stats.SUMMARY_COLUMNS)},
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rn,
    count(*) OVER (PARTITION BY column_name) AS n
  FROM long
), summary AS (
  SELECT column_name, CAST(max(n) AS BIGINT) AS count, min(value) AS min,
    max(value) FILTER (WHERE rn = (n + 3) // 4) AS p25,
    max(value) FILTER (WHERE rn = (3 * n + 3) // 4) AS p75, max(value) AS max
  FROM ranked GROUP BY column_name
), names AS (SELECT unnest({list(stats.SUMMARY_COLUMNS)}) AS column_name)
SELECT names.column_name, coalesce(count, 0) AS count, min, p25, p75, max
FROM names LEFT JOIN summary USING (column_name)
"""

NUMERIC_HISTOGRAMS_SQL = f"""
WITH {_CATALOG}, {_long_values_sql(stats.HISTOGRAM_COLUMNS)},
bounds AS (
  SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY column_name
), widths AS (
  SELECT *, hi - lo AS r,
    least((hi - lo) / (log2(n) + 1), greatest(2 * (q3 - q1) * pow(n, -1 / 3), (hi - lo) / (2 * sqrt(n)))) AS w
  FROM bounds
), plan AS (
  SELECT column_name, lo, hi, r, CASE WHEN r = 0 OR w = 0 THEN 1 ELSE CAST(ceil(r / w) AS BIGINT) END AS k FROM widths
), grid AS (
  SELECT column_name, lo, r, k, unnest(generate_series(1, k)) AS bin FROM plan
), guessed AS (
  SELECT l.column_name, l.value, p.lo, p.r, p.k,
    CASE WHEN p.r = 0 THEN 1 ELSE least(floor((l.value - p.lo) * p.k / p.r) + 1, p.k) END AS g
  FROM long l JOIN plan p USING (column_name)
), settled AS (
  SELECT column_name, value, lo, r, k,
    CASE WHEN g > 1 AND value < lo + (g - 1 - 1) * r / k THEN g - 1 ELSE g END AS g
  FROM guessed
), binned AS (
  SELECT column_name, CASE WHEN g < k AND value >= lo + g * r / k THEN g + 1 ELSE g END AS bin
  FROM settled
), counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT grid.column_name, CAST(grid.bin AS INTEGER) AS bin,
  grid.lo + (grid.bin - 1) * grid.r / grid.k AS lo, grid.lo + grid.bin * grid.r / grid.k AS hi,
  CAST(coalesce(counts.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN counts ON grid.column_name = counts.column_name AND grid.bin = counts.bin
"""

RUNTIME_DENSITY_SQL = f"""
WITH {_CATALOG},
v AS (SELECT CAST(runtime AS DOUBLE) AS v FROM catalog WHERE runtime IS NOT NULL AND NOT isnan(runtime)),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
p AS (SELECT *, sd * pow(n, -1 / 5) AS h FROM s WHERE n >= 2 AND sd > 0),
grid AS (SELECT p.*, lo + i * (hi - lo) / 199 AS x FROM p, range(0, 200) t(i))
SELECT x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, v GROUP BY x, n, h
"""


def _correlation_sql() -> str:
    cols = CORRELATION_COLUMNS
    base = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols[:-1])
    keep = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in cols[:-1])
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN stddev_samp({a}) <> 0 AND stddev_samp({b}) <> 0 THEN "
                f"round(covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})), 9) END AS r FROM m"
            )
    return (
        f"WITH {_CATALOG}, m AS (SELECT {base}, CAST(coalesce(revenue, 0) - coalesce(budget, 0) AS DOUBLE) AS profit_loss "
        f"FROM catalog WHERE {keep})\n" + "\nUNION ALL ".join(parts)
    )


CORRELATION_MATRIX_SQL = _correlation_sql()

TITLE_GENRES_SQL = f"""
WITH {_CATALOG}, g AS ({_entries('genres', ('id', 'name'), 'id_ori, title')})
SELECT id_ori, title, TRY_CAST(e.id AS INTEGER) AS genre_id, e.name AS genre FROM g
"""

TITLE_COUNTRIES_SQL = f"""
WITH {_CATALOG}, g AS (
  SELECT id_ori, original_title, unnest({cat.sql_literal_list('production_countries', ('iso_3166_1', 'name'))}) AS e
  FROM catalog WHERE production_countries_values <> '')
SELECT id_ori, original_title, e.iso_3166_1 AS cntry_code, e.name AS cntry_name FROM g
"""

TITLE_COMPANIES_SQL = f"""
WITH {_CATALOG}, g AS ({_entries('production_companies', ('name', 'id'), 'id_ori, title')})
SELECT id_ori, title, TRY_CAST(e.id AS BIGINT) AS company_id, e.name AS company FROM g
"""

TITLE_PROFIT_SQL = f"""
WITH {_CATALOG}
SELECT id_ori, original_title, revenue, budget, coalesce(revenue, 0) - coalesce(budget, 0) AS profit_loss FROM catalog
"""

TITLES_PER_YEAR_SQL = f"""
WITH {_CATALOG}
SELECT {_YEAR_OR_ZERO} AS release_year, count(*) AS count
FROM catalog WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TITLES_PER_COUNTRY_SQL = f"""
WITH t AS ({TITLE_COUNTRIES_SQL})
SELECT cntry_code AS code, cntry_name AS name, count(*) AS count FROM t GROUP BY ALL
ORDER BY count DESC, code ASC NULLS LAST, name ASC NULLS LAST
"""

TITLES_PER_COLLECTION_SQL = f"""
WITH {_CATALOG}
SELECT name, count(*) AS count FROM catalog WHERE name IS NOT NULL GROUP BY name ORDER BY count DESC, name LIMIT 20
"""

GENRE_FREQUENCY_SQL = f"""
WITH g AS ({TITLE_GENRES_SQL})
SELECT genre, count(*) AS count FROM g GROUP BY genre ORDER BY count DESC, genre ASC NULLS LAST
"""

GENRE_YEAR_COUNTS_SQL = f"""
WITH {_CATALOG}, g AS (
  SELECT {_YEAR_OR_ZERO} AS release_year, unnest({cat.sql_literal_list('genres', ('id', 'name'))}) AS e
  FROM catalog WHERE release_date IS NOT NULL)
SELECT release_year, e.name AS genre, count(*) AS count FROM g GROUP BY ALL
"""

TITLES_PER_COMPANY_SQL = f"""
WITH c AS ({TITLE_COMPANIES_SQL})
SELECT company, count(*) AS count FROM c GROUP BY company ORDER BY count DESC, company ASC NULLS LAST
"""

KEYWORD_FREQUENCY_SQL = f"""
WITH k AS (SELECT id, unnest({cat.sql_literal_list('keywords', ('id', 'name'))}) AS e FROM keywords)
SELECT e.name AS keyword, count(*) AS count, count(DISTINCT id) AS titles FROM k GROUP BY 1
ORDER BY count DESC, keyword ASC NULLS LAST
"""

MOST_VOTED_SQL = f"""
WITH {_CATALOG}
SELECT id_ori, original_title, vote_count, vote_average FROM catalog
ORDER BY vote_count DESC NULLS LAST, {_ID_ORDER} LIMIT 21
"""

TOP_BY_BUDGET_SQL = f"""
WITH {_CATALOG}
SELECT id_ori, original_title, budget, revenue FROM catalog ORDER BY budget DESC NULLS LAST, {_ID_ORDER} LIMIT 10
"""

TOP_BY_REVENUE_SQL = f"""
WITH {_CATALOG}
SELECT id_ori, original_title, revenue, budget FROM catalog ORDER BY revenue DESC NULLS LAST, {_ID_ORDER} LIMIT 10
"""

BIGGEST_LOSSES_SQL = f"""
WITH p AS ({TITLE_PROFIT_SQL})
SELECT * FROM p WHERE revenue > 0 AND profit_loss < 0 ORDER BY profit_loss, {_ID_ORDER} LIMIT 10
"""


def _label_sql(c: str) -> str:
    x = f"CAST({c} AS DECIMAL(38, 6))"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} >= 1000000 THEN "
        f"'$' || CAST(CAST(round_even({x} / 1000000, 1) AS DECIMAL(38, 1)) AS VARCHAR) || 'M' "
        f"ELSE '$' || CAST(CAST(round_even({x} / 1000, 0) AS DECIMAL(38, 0)) AS VARCHAR) || 'K' END"
    )


MONEY_LABELS_SQL = f"""
WITH {_CATALOG}
SELECT id_ori, budget, revenue, {_label_sql('budget')} AS budget_label, {_label_sql('revenue')} AS revenue_label
FROM catalog
"""

YEARLY_MONEY_TOTALS_SQL = f"""
WITH {_CATALOG}, p AS (
  SELECT *, {_YEAR_OR_ZERO} AS release_year, coalesce(revenue, 0) - coalesce(budget, 0) AS profit_loss
  FROM catalog WHERE release_date IS NOT NULL)
SELECT release_year, count(*) AS titles, CAST(coalesce(sum(budget), 0) AS BIGINT) AS budget_total,
  CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue_total, CAST(sum(profit_loss) AS BIGINT) AS profit_total,
  count(*) FILTER (WHERE revenue > 0 AND profit_loss < 0) AS losses
FROM p GROUP BY release_year
"""

TITLES_WITHOUT_CREDITS_SQL = f"""
WITH {_CATALOG}
SELECT id_ori, title FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM credits WHERE credits.id = ({_WHOLE_ID.replace('id_ori', 'c.id_ori')}))
"""

PREPARE_CATALOG_SQL = cat.PREPARED_CATALOG_SQL
