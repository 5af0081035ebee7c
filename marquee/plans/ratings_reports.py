"""Rating analytics jobs: repeats, current ratings, activity statistics and
ratings joined to the prepared catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import joins, ratings
from marquee.plans import catalog as cat
from marquee.sources.files import read_input
from marquee.sources.schemas import CATALOG, LINKS, RATINGS

DIGITS = 9


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, RATINGS)


def repeated_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.repeated_ratings(_ratings(spark, root))


def latest_rating_per_pair(spark: SparkSession, root: str) -> DataFrame:
    return ratings.latest_per_pair(ratings.usable(_ratings(spark, root)))


def user_rating_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_sessions(_ratings(spark, root))


def rating_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_value_histogram(_ratings(spark, root))


def ratings_per_year(spark: SparkSession, root: str) -> DataFrame:
    return ratings.ratings_per_year(_ratings(spark, root))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    out = ratings.movie_rating_stats(_ratings(spark, root))
    return out.withColumn("stddev_rating", F.round("stddev_rating", DIGITS))


def user_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    return ratings.user_activity_stats(_ratings(spark, root))


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    return ratings.top_rated(ratings.movie_rating_stats(_ratings(spark, root)), 50, 100)


def dangling_ratings(spark: SparkSession, root: str) -> DataFrame:
    return joins.dangling_ratings(_ratings(spark, root), read_input(spark, root, CATALOG))


def ratings_with_titles(spark: SparkSession, root: str) -> DataFrame:
    return joins.ratings_with_titles(_ratings(spark, root), cat.catalog_for_reports(spark, root))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return joins.genre_rating_stats(_ratings(spark, root), cat.catalog_for_reports(spark, root))


def rating_id_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and titles that meet the catalog directly by id and through the
    links id map, to tell which id system the ratings use."""
    return joins.rating_id_coverage(_ratings(spark, root), read_input(spark, root, CATALOG), read_input(spark, root, LINKS))


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's rating entries, share and mean rating per genre."""
    out = joins.user_genre_affinity(_ratings(spark, root), cat.catalog_for_reports(spark, root))
    return out.withColumn("share", F.round("share", DIGITS))


def rating_vote_agreement(spark: SparkSession, root: str) -> DataFrame:
    stats = ratings.movie_rating_stats(_ratings(spark, root))
    out = joins.rating_vote_agreement(stats, cat.catalog_for_reports(spark, root))
    return out.select("titles", F.round("r", DIGITS).alias("r"))


# Check SQL (DuckDB dialect) for the jobs above, over the raw inputs
# registered under their names; compared with the Spark results in the tests.

_USABLE = "usable AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating))"
_CATALOG = f"catalog AS ({cat.PREPARED_CATALOG_SQL})"
_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_KEYED = f"keyed AS (SELECT *, {_WHOLE.format(c='id_ori')} AS mid FROM catalog)"

REPEATED_RATINGS_SQL = """
SELECT userId, movieId, count(*) AS rows,
  count(DISTINCT rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS distinct_ratings,
  min(timestamp) AS first_time, max(timestamp) AS last_time
FROM ratings GROUP BY userId, movieId HAVING count(*) > 1
"""

LATEST_RATING_PER_PAIR_SQL = f"""
WITH {_USABLE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn FROM usable)
SELECT userId, movieId, rating, timestamp FROM ranked WHERE rn = 1
"""

RATING_VALUE_HISTOGRAM_SQL = f"WITH {_USABLE} SELECT rating, count(*) AS count FROM usable GROUP BY rating ORDER BY rating"

RATINGS_PER_YEAR_SQL = f"""
WITH {_USABLE}
SELECT CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year, count(*) AS ratings,
  count(DISTINCT userId) AS users, count(DISTINCT movieId) AS titles, avg(rating) AS mean_rating
FROM usable GROUP BY 1 ORDER BY 1
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {_USABLE}
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS users, avg(rating) AS mean_rating,
  round(stddev_samp(rating), 9) AS stddev_rating, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM usable GROUP BY movieId
"""

USER_ACTIVITY_STATS_SQL = f"""
WITH {_USABLE}
SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS titles, avg(rating) AS mean_rating,
  min(timestamp) AS first_time, max(timestamp) AS last_time
FROM usable GROUP BY userId
"""

TOP_RATED_MOVIES_SQL = f"""
WITH {_USABLE}, s AS (
  SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating FROM usable GROUP BY movieId HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, movieId ASC) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, movieId, ratings, mean_rating FROM r WHERE rank <= 100
"""

DANGLING_RATINGS_SQL = f"""
WITH ids AS (SELECT DISTINCT {_WHOLE.format(c='id')} AS mid FROM movies_metadata)
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS users FROM ratings
WHERE movieId NOT IN (SELECT mid FROM ids WHERE mid IS NOT NULL) GROUP BY movieId
"""

RATINGS_WITH_TITLES_SQL = f"""
WITH {_USABLE}, {_CATALOG}, {_KEYED}
SELECT r.userId, r.movieId, r.rating, r.timestamp, k.title,
  CAST(CASE WHEN regexp_full_match(k.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN year(try_strptime(k.release_date, '%Y-%m-%d')) END AS INTEGER) AS release_year,
  k.genres_value
FROM usable r JOIN keyed k ON r.movieId = k.mid
"""

GENRE_RATING_STATS_SQL = f"""
WITH {_USABLE}, {_CATALOG}, {_KEYED},
g AS (SELECT mid, unnest({cat.sql_literal_list('genres', ('id', 'name'))}).name AS genre FROM keyed)
SELECT g.genre, count(*) AS ratings, count(DISTINCT r.movieId) AS titles, avg(CAST(r.rating AS DOUBLE)) AS mean_rating
FROM usable r JOIN g ON r.movieId = g.mid GROUP BY g.genre
"""

RATING_VOTE_AGREEMENT_SQL = f"""
WITH {_USABLE}, {_CATALOG}, {_KEYED},
s AS (SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating FROM usable GROUP BY movieId),
p AS (
  SELECT CAST(k.vote_average AS DOUBLE) AS va, s.mean_rating AS mr FROM s JOIN keyed k ON s.movieId = k.mid
  WHERE s.ratings >= 20 AND k.vote_average IS NOT NULL AND NOT isnan(k.vote_average))
SELECT count(*) AS titles,
  CASE WHEN stddev_samp(va) <> 0 AND stddev_samp(mr) <> 0
       THEN round(covar_samp(va, mr) / (stddev_samp(va) * stddev_samp(mr)), 9) END AS r
FROM p
"""

RATING_ID_COVERAGE_SQL = f"""
WITH t AS (SELECT movieId, count(*) AS n FROM ratings GROUP BY movieId),
ids AS (SELECT DISTINCT {_WHOLE.format(c='id')} AS cat FROM movies_metadata),
direct AS (SELECT movieId, n, movieId IN (SELECT cat FROM ids WHERE cat IS NOT NULL) AS hit FROM t),
through AS (
  SELECT t.movieId, t.n, bool_or(l.tmdbId IN (SELECT cat FROM ids WHERE cat IS NOT NULL)) AS hit
  FROM t LEFT JOIN links l ON t.movieId = l.movieId AND l.tmdbId IS NOT NULL GROUP BY t.movieId, t.n)
SELECT 'direct' AS id_system, CAST(coalesce(sum(n) FILTER (WHERE hit), 0) AS BIGINT) AS ratings_matched,
  count(*) FILTER (WHERE hit) AS titles_matched, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings FROM direct
UNION ALL
SELECT 'via_links', CAST(coalesce(sum(n) FILTER (WHERE hit), 0) AS BIGINT), count(*) FILTER (WHERE hit),
  CAST(coalesce(sum(n), 0) AS BIGINT) FROM through
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {_USABLE}, {_CATALOG}, {_KEYED},
g AS (SELECT mid, unnest({cat.sql_literal_list('genres', ('id', 'name'))}).name AS genre FROM keyed),
e AS (SELECT r.userId, g.genre, CAST(r.rating AS DOUBLE) AS rating FROM usable r JOIN g ON r.movieId = g.mid),
pg AS (SELECT userId, genre, count(*) AS ratings, sum(rating) AS total FROM e GROUP BY userId, genre),
pu AS (SELECT userId, sum(ratings) AS n FROM pg GROUP BY userId)
SELECT pg.userId, pg.genre, pg.ratings, round(pg.ratings / pu.n, 9) AS share, pg.total / pg.ratings AS mean_rating
FROM pg JOIN pu USING (userId)
"""

USER_RATING_SESSIONS_SQL = """
WITH u AS (SELECT userId, movieId, timestamp FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
g AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= 1800 THEN 0 ELSE 1 END AS starts FROM u WINDOW w AS (PARTITION BY userId ORDER BY timestamp)),
n AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY userId ORDER BY timestamp) AS INTEGER) AS session FROM g)
SELECT userId, session, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS ratings, count(DISTINCT movieId) AS titles
FROM n GROUP BY 1, 2
"""
