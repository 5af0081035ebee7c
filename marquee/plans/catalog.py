"""Catalog preparation: clean, deduplicate and flatten the raw film catalog.

The steps, in order: drop NULL and excluded ids; drop rows missing a nested
list; replace exactly-empty lists by an ``Unknown`` placeholder; cast money
to bigint and popularity to float; keep one row per (imdb_id, title,
release_date, overview), preferring the most votes; rename ``id`` and
``poster_path``; add one column per key of the collection object; add the
comma-joined names of genres, companies and countries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import COMPANIES, COUNTRIES, GENRES, joined_names, parse_list, parse_map
from marquee.functions.values import to_bigint, to_float
from marquee.operators import cleaning
from marquee.operators.nested import collect_map_keys, map_to_columns
from marquee.sources.files import read_input
from marquee.sources.schemas import CATALOG
from marquee.sources.tables import save_table

# Attributes of a collection record, always present as columns; further keys
# found in the data are added after discovery.
COLLECTION_KEYS = ("backdrop_path", "id", "name", "poster_path")

VALUE_COLUMNS = {
    "production_companies_values": ("production_companies", COMPANIES),
    "production_countries_values": ("production_countries", COUNTRIES),
    "genres_value": ("genres", GENRES),
}


def filtered_catalog(raw: DataFrame) -> DataFrame:
    """The catalog after the id exclusion, the missing-list drop and the
    placeholder replacement; text columns still raw."""
    return raw.transform(cleaning.exclude_ids).transform(cleaning.require_present).transform(cleaning.fill_empty_lists)


# Order that picks the surviving copy of a duplicated entry: most votes, then
# the larger short measures, then the id, each largest first with NULL lowest.
SURVIVOR_ORDER = ("vote_count", "popularity", "revenue", "budget", "runtime", "vote_average", "id")


def deduplicated_catalog(raw: DataFrame) -> DataFrame:
    """Filtered, typed and deduplicated catalog with renamed id columns."""
    typed = filtered_catalog(raw).transform(cleaning.coerce_types)
    prefer = [F.col(c) for c in SURVIVOR_ORDER]
    return cleaning.deduplicate(typed, cleaning.DUPLICATE_KEY, prefer).transform(cleaning.rename_columns)


def clean_catalog(raw: DataFrame, collection_keys: Sequence[str] = COLLECTION_KEYS) -> DataFrame:
    """The prepared catalog with the given collection keys as columns.

    Lazy: no job runs.  Reports use this directly and skip key discovery.
    """
    return flatten_catalog(deduplicated_catalog(raw), collection_keys)


def flatten_catalog(deduped: DataFrame, collection_keys: Sequence[str]) -> DataFrame:
    """Add the collection attributes, the joined-name columns and then any other
    collection keys to a deduplicated catalog."""
    parsed = parse_map("belongs_to_collection")
    flat = map_to_columns(deduped, parsed, COLLECTION_KEYS)
    flat = flat.withColumns({name: joined_names(parse_list(src, schema)) for name, (src, schema) in VALUE_COLUMNS.items()})
    return map_to_columns(flat, parsed, sorted(set(collection_keys) - set(COLLECTION_KEYS)))


def collection_keys(deduped: DataFrame) -> list[str]:
    """The collection attributes plus every other key found in the data."""
    return sorted(set(COLLECTION_KEYS) | set(collect_map_keys(deduped, parse_map("belongs_to_collection"))))


def prepare_catalog(raw: DataFrame) -> DataFrame:
    """The prepared catalog with the collection attributes and every other
    collection key that occurs as columns.  Key discovery runs one job now;
    the result stays lazy."""
    deduped = deduplicated_catalog(raw)
    return flatten_catalog(deduped, collection_keys(deduped))


def raw_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, CATALOG)


def catalog_for_reports(spark: SparkSession, root: str) -> DataFrame:
    """Prepared catalog with the collection attributes (no discovery job)."""
    return clean_catalog(raw_catalog(spark, root))


def prepare_catalog_table(spark: SparkSession, root: str, database: str = "movies", table: str = "clean_catalog") -> DataFrame:
    """Prepare the catalog under ``root`` and store it as ``database.table``.

    The deduplicated catalog is persisted while the job runs, so key
    discovery and the write read it once, and released afterwards.
    """
    deduped = deduplicated_catalog(raw_catalog(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return save_table(flatten_catalog(deduped, collection_keys(deduped)), database, table)
    finally:
        deduped.unpersist()


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows and cells each cleaning rule removes or changes, one row per rule.

    Input rows minus excluded, missing-list and duplicate rows equals the
    prepared catalog's row count.  One aggregation counts the filters and
    cell rewrites; a second counts the surplus rows of duplicate groups.
    """
    listed = F.col("id").isNull() | F.col("id").isin(list(cleaning.EXCLUDED_IDS))
    missing = F.lit(False)
    for c in cleaning.NESTED_COLUMNS:
        missing = missing | F.col(c).isNull()
    present = ~listed & ~missing

    def changed(c: str, cast) -> F.Column:
        return present & F.col(c).isNotNull() & cast(c).isNull()

    rules = {
        "excluded_ids": listed,
        "missing_nested": ~listed & missing,
        "empty_genres": present & (F.col("genres") == "[]"),
        "empty_companies": present & (F.col("production_companies") == "[]"),
        "empty_countries": present & (F.col("production_countries") == "[]"),
        "budget_unparsed": changed("budget", to_bigint),
        "revenue_unparsed": changed("revenue", to_bigint),
        "popularity_unparsed": changed("popularity", to_float),
    }
    wide = raw.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    counted = wide.unpivot([], list(rules), "rule", "rows")
    groups = cleaning.require_present(cleaning.exclude_ids(raw)).groupBy(*cleaning.DUPLICATE_KEY).count()
    surplus = groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("rows")).select(
        F.lit("duplicates_removed").alias("rule"), "rows"
    )
    return counted.unionByName(surplus).select("rule", F.col("rows").cast("bigint"))


# Check SQL (DuckDB dialect) over the raw tables registered under their
# names.  It states the prepared catalog independently of the Spark code:
# nested values are pulled out with regular expressions instead of a parser.
# Surviving duplicates follow the same order, then the rest of the row.

# A Python-literal value: quoted text in either style, or a bare token.
_LITERAL_VALUE = r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^,}]+)"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# Escapes of Python-literal text and the characters they stand for, as SQL
# string literals: non-breaking space, single quote, double quote.
_SQL_ESCAPES = ((r"'\xa0'", "chr(160)"), (r"'\'''", "''''"), ("'\\\"'", "'\"'"))


def _sql_unquote(v: str) -> str:
    inner = f"{v}[2:-2]"
    for escape, char in _SQL_ESCAPES:
        inner = f"replace({inner}, {escape}, {char})"
    return (
        f"CASE WHEN {v} IS NULL OR {v} IN ('', 'None') THEN NULL "
        f"WHEN {v}[1] IN ('''', '\"') THEN {inner} ELSE trim({v}) END"
    )


def sql_literal_value(obj: str, key: str) -> str:
    """SQL for the text value of ``key`` in a Python-literal object cell."""
    pattern = "'" + key + "': " + _LITERAL_VALUE
    return _sql_unquote(f"regexp_extract({obj}, {_sql_text(pattern)}, 1)")


def sql_literal_list(cell: str, fields: tuple[str, ...]) -> str:
    """SQL for a Python-literal list cell as a list of structs of ``fields``;
    NULL when the cell is not a bracketed list."""
    parts = ", ".join(f'"{f}": {sql_literal_value("e", f)}' for f in fields)
    return (
        f"CASE WHEN regexp_full_match({cell}, '\\s*\\[.*\\]\\s*') THEN "
        f"list_transform(regexp_extract_all({cell}, '\\{{[^{{}}]*\\}}'), lambda e: {{{parts}}}) END"
    )


def sql_literal_names(cell: str) -> str:
    """SQL for the comma-joined non-NULL names of a Python-literal list."""
    names = f"list_transform({sql_literal_list(cell, ('name',))}, lambda x: x.name)"
    return f"array_to_string(list_filter({names}, lambda x: x IS NOT NULL), ',')"


FILTERED_CATALOG_SQL = """
  SELECT * REPLACE (
    CASE WHEN genres = '[]' THEN '[{''id'': 0, ''name'': ''Unknown''}]' ELSE genres END AS genres,
    CASE WHEN production_companies = '[]' THEN '[{''name'': ''Unknown'', ''id'': 0}]'
         ELSE production_companies END AS production_companies,
    CASE WHEN production_countries = '[]' THEN '[{''iso_3166_1'': ''Unknown'', ''name'': ''Unknown''}]'
         ELSE production_countries END AS production_countries)
  FROM movies_metadata
  WHERE id IS NOT NULL AND id NOT IN ('82663', '162372', '215848')
    AND genres IS NOT NULL AND production_companies IS NOT NULL AND production_countries IS NOT NULL
"""

PREPARED_CATALOG_SQL = f"""
WITH filtered AS ({FILTERED_CATALOG_SQL}), typed AS (
  SELECT * REPLACE (
    TRY_CAST(trunc(TRY_CAST(budget AS DECIMAL(38, 6))) AS BIGINT) AS budget,
    TRY_CAST(trunc(revenue) AS BIGINT) AS revenue,
    TRY_CAST(popularity AS FLOAT) AS popularity)
  FROM filtered
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY imdb_id, title, release_date, overview
    ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, revenue DESC NULLS LAST,
      budget DESC NULLS LAST, runtime DESC NULLS LAST, vote_average DESC NULLS LAST, id DESC NULLS LAST,
      adult DESC NULLS LAST, belongs_to_collection DESC NULLS LAST, genres DESC NULLS LAST,
      homepage DESC NULLS LAST, original_language DESC NULLS LAST, original_title DESC NULLS LAST,
      poster_path DESC NULLS LAST, production_companies DESC NULLS LAST,
      production_countries DESC NULLS LAST, spoken_languages DESC NULLS LAST, status DESC NULLS LAST,
      tagline DESC NULLS LAST, video DESC NULLS LAST) AS rn
  FROM typed
), kept AS (
  SELECT * EXCLUDE (rn) RENAME (id AS id_ori, poster_path AS poster_path_ori) FROM ranked WHERE rn = 1
), collection AS (
  SELECT *,
    CASE WHEN regexp_full_match(belongs_to_collection, '\\s*\\{{.*\\}}\\s*') THEN belongs_to_collection END AS _obj
  FROM kept
)
SELECT * EXCLUDE (_obj),
  {sql_literal_value('_obj', 'backdrop_path')} AS backdrop_path,
  {sql_literal_value('_obj', 'id')} AS id,
  {sql_literal_value('_obj', 'name')} AS name,
  {sql_literal_value('_obj', 'poster_path')} AS poster_path,
  {sql_literal_names('production_companies')} AS production_companies_values,
  {sql_literal_names('production_countries')} AS production_countries_values,
  {sql_literal_names('genres')} AS genres_value
FROM collection
"""
