"""Catalog cleaning: id exclusion, missing-value drops, placeholder lists,
type coercion, duplicate detection and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import to_bigint, to_float

# Catalog ids removed before any analysis.
EXCLUDED_IDS = ("82663", "162372", "215848")

# Nested columns a usable catalog row must carry.
NESTED_COLUMNS = ("genres", "production_companies", "production_countries")

# One-element lists that stand for an empty list in each nested column.
EMPTY_LIST_PLACEHOLDERS = {
    "genres": "[{'id': 0, 'name': 'Unknown'}]",
    "production_companies": "[{'name': 'Unknown', 'id': 0}]",
    "production_countries": "[{'iso_3166_1': 'Unknown', 'name': 'Unknown'}]",
}

# Key that identifies one catalog entry across re-scrapes.
DUPLICATE_KEY = ("imdb_id", "title", "release_date", "overview")

# Columns renamed before the collection attributes become columns.
RENAMES = {"id": "id_ori", "poster_path": "poster_path_ori"}


def exclude_ids(df: DataFrame, ids: Iterable[str] = EXCLUDED_IDS, column: str = "id") -> DataFrame:
    """Drop rows whose id is NULL or listed."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(ids)))


def require_present(df: DataFrame, columns: Sequence[str] = NESTED_COLUMNS) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def fill_empty_lists(df: DataFrame, placeholders: Mapping[str, str] = EMPTY_LIST_PLACEHOLDERS) -> DataFrame:
    """Replace cells that are exactly ``[]`` with a placeholder list."""
    return df.withColumns(
        {c: F.when(F.col(c) == "[]", F.lit(p)).otherwise(F.col(c)) for c, p in placeholders.items()}
    )


def coerce_types(df: DataFrame) -> DataFrame:
    """Budget and revenue to bigint, popularity to float; junk becomes NULL."""
    return df.withColumns(
        {
            "budget": to_bigint("budget"),
            "revenue": to_bigint("revenue"),
            "popularity": to_float("popularity"),
        }
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RENAMES) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def with_profit(df: DataFrame, revenue: str = "revenue", budget: str = "budget", name: str = "profit_loss") -> DataFrame:
    """Add revenue minus budget, a NULL side counting as 0."""
    return df.withColumn(name, F.coalesce(F.col(revenue), F.lit(0)) - F.coalesce(F.col(budget), F.lit(0)))


def duplicate_groups(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Key combinations held by more than one row, with their row count.

    NULL key parts group together.  Partial aggregation keeps the shuffle to
    one row per key and map task, whatever the size of a group.
    """
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def duplicate_row_total(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """All rows in duplicate groups, every copy counted; NULL without groups."""
    return duplicate_groups(df, keys).agg(F.sum("count").cast("bigint").alias("total"))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEY,
    prefer: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key.

    ``prefer`` lists sort keys, largest first wins (NULL lowest).  Each
    column is taken with ``max_by`` under that order, so a report that needs
    a few columns reads only those, the keys and the order columns.  Make the
    order unique within a key (end it with an id) so every column comes from
    the same row.  Grouped aggregation rather than a window: a key holding a
    large share of the rows is combined map-side instead of landing in one
    task.
    """
    if prefer is None:
        return df.dropDuplicates(list(keys))
    order = F.struct(*[p.alias(f"_k{i}") for i, p in enumerate(prefer)])
    others = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(*[F.max_by(F.col(c), order).alias(c) for c in others])
    return kept.select(*df.columns)
