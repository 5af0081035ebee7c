"""People and keyword reports from the credits and keyword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import credits as cr
from marquee.plans.catalog import sql_literal_list
from marquee.sources.files import read_input
from marquee.sources.schemas import CREDITS, KEYWORDS, RATINGS


def title_keywords(spark: SparkSession, root: str) -> DataFrame:
    return cr.title_keywords(read_input(spark, root, KEYWORDS))


def director_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return cr.director_rating_stats(read_input(spark, root, CREDITS), read_input(spark, root, RATINGS))


def cast_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return cr.cast_title_counts(read_input(spark, root, CREDITS))


def director_actor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return cr.director_actor_pairs(read_input(spark, root, CREDITS))


def titles_sharing_keywords(spark: SparkSession, root: str) -> DataFrame:
    return cr.titles_sharing_keywords(read_input(spark, root, KEYWORDS))


# Check SQL (DuckDB dialect) over the raw inputs registered under their
# names; compared with the Spark results in the tests.

TITLE_KEYWORDS_SQL = f"""
WITH k AS (SELECT id, unnest({sql_literal_list('keywords', ('id', 'name'))}) AS e FROM keywords)
SELECT id, TRY_CAST(e.id AS BIGINT) AS keyword_id, e.name AS keyword FROM k
"""

DIRECTOR_RATING_STATS_SQL = f"""
WITH c AS (SELECT id, unnest({sql_literal_list('crew', ('job', 'name'))}) AS e FROM credits),
d AS (SELECT DISTINCT e.name AS director, id AS title_id FROM c
      WHERE e.job = 'Director' AND e.name IS NOT NULL AND id IS NOT NULL),
t AS (SELECT movieId, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS total FROM ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY movieId)
SELECT director, count(DISTINCT title_id) AS titles, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings,
  sum(total) / sum(n) AS mean_rating
FROM d LEFT JOIN t ON d.title_id = t.movieId GROUP BY director
"""

CAST_TITLE_COUNTS_SQL = f"""
WITH c AS (SELECT id, unnest({sql_literal_list('casts', ('name',))}) AS e FROM credits),
p AS (SELECT DISTINCT e.name AS name, id FROM c WHERE id IS NOT NULL)
SELECT name, count(*) AS titles FROM p GROUP BY name ORDER BY titles DESC, name ASC NULLS LAST
"""

DIRECTOR_ACTOR_PAIRS_SQL = f"""
WITH w AS (SELECT id, unnest({sql_literal_list('crew', ('id', 'job', 'name'))}) AS e FROM credits),
c AS (SELECT id, unnest({sql_literal_list('casts', ('id', 'name'))}) AS e FROM credits),
d AS (SELECT id, TRY_CAST(e.id AS BIGINT) AS director_id, e.name AS name FROM w WHERE e.job = 'Director' AND TRY_CAST(e.id AS BIGINT) IS NOT NULL),
a AS (SELECT id, TRY_CAST(e.id AS BIGINT) AS actor_id, e.name AS name FROM c WHERE TRY_CAST(e.id AS BIGINT) IS NOT NULL),
p AS (SELECT director_id, actor_id, count(DISTINCT d.id) AS titles FROM d JOIN a ON d.id = a.id WHERE director_id <> actor_id GROUP BY 1, 2)
SELECT director_id, actor_id, (SELECT min(name) FROM d WHERE d.director_id = p.director_id) AS director,
  (SELECT min(name) FROM a WHERE a.actor_id = p.actor_id) AS actor, titles
FROM p WHERE titles >= 2
"""

TITLES_SHARING_KEYWORDS_SQL = f"""
WITH k AS (SELECT id, unnest({sql_literal_list('keywords', ('id', 'name'))}) AS e FROM keywords),
s AS (SELECT DISTINCT id, TRY_CAST(e.id AS BIGINT) AS keyword FROM k WHERE TRY_CAST(e.id AS BIGINT) IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.id, b.id AS similar_id, count(*) AS shared FROM s a JOIN s b ON a.keyword = b.keyword AND a.id <> b.id GROUP BY 1, 2),
q AS (SELECT p.id, similar_id, shared, CAST(shared AS DOUBLE) / (a.n + b.n - shared) AS similarity
  FROM p JOIN n a ON p.id = a.id JOIN n b ON similar_id = b.id),
r AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank, similar_id, shared, similarity FROM q)
SELECT * FROM r WHERE rank <= 10
"""
