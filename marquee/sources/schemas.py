"""Declared schemas of the five inputs and their raw (as delivered) forms."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Names of the five inputs, as files ``<name>.parquet`` under a source root.
CATALOG = "movies_metadata"
RATINGS = "ratings"
CREDITS = "credits"
KEYWORDS = "keywords"
LINKS = "links"
INPUTS = (CATALOG, RATINGS, CREDITS, KEYWORDS, LINKS)

# Declared (typed) schemas used when the inputs are registered as tables.
DECLARED_DDL = {
    RATINGS: "userId INT, movieId INT, rating FLOAT, timestamp BIGINT",
    KEYWORDS: "id BIGINT, keywords STRING",
    LINKS: "movieId BIGINT, imdbId BIGINT, tmdbId BIGINT",
    CATALOG: (
        "adult BOOLEAN, belongs_to_collection STRING, budget BIGINT, genres STRING, "
        "homepage STRING, id BIGINT, imdb_id BIGINT, original_language STRING, "
        "original_title STRING, overview STRING, popularity FLOAT, poster_path STRING, "
        "production_companies STRING, production_countries STRING, release_date DATE, "
        "revenue BIGINT, runtime FLOAT, spoken_languages STRING, status STRING, "
        "tagline STRING, title STRING, video BOOLEAN, vote_average FLOAT, vote_count INT"
    ),
    CREDITS: "casts STRING, crew STRING, id BIGINT",
}

# The raw catalog as delivered: ids, money and dates still text.
RAW_CATALOG_DDL = (
    "adult STRING, belongs_to_collection STRING, budget STRING, genres STRING, "
    "homepage STRING, id STRING, imdb_id STRING, original_language STRING, "
    "original_title STRING, overview STRING, popularity STRING, poster_path STRING, "
    "production_companies STRING, production_countries STRING, release_date STRING, "
    "revenue DOUBLE, runtime DOUBLE, spoken_languages STRING, status STRING, "
    "tagline STRING, title STRING, video BOOLEAN, vote_average DOUBLE, vote_count INT"
)

# Raw ratings: 64-bit ids, as delivered.
RAW_RATINGS_DDL = "userId BIGINT, movieId BIGINT, rating FLOAT, timestamp BIGINT"


# Raw forms of every input, as delivered.
RAW_DDL = {
    CATALOG: RAW_CATALOG_DDL,
    RATINGS: RAW_RATINGS_DDL,
    CREDITS: "casts STRING, crew STRING, id BIGINT",
    KEYWORDS: "id BIGINT, keywords STRING",
    LINKS: "movieId BIGINT, imdbId BIGINT, tmdbId BIGINT",
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED_DDL[name])


def raw_catalog_schema() -> StructType:
    return StructType.fromDDL(RAW_CATALOG_DDL)


def raw_ratings_schema() -> StructType:
    return StructType.fromDDL(RAW_RATINGS_DDL)
