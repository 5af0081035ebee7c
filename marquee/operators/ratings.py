"""Rating-table analytics: validation, current ratings, repeats and activity
statistics.

Ratings are the large fact table and one title may hold a large share of
them, so every per-key result here is a grouped aggregation (combined
map-side before the shuffle) rather than a window over the key, which would
put a hot key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.values import is_number, utc_seconds_to_timestamp, utc_year
from marquee.operators.reports import with_row_rank

MAX_INT_ID = 2**31 - 1

# Quarantine reasons, in the order they are checked.
NULL_RATING = "null_rating"
BAD_RATING = "bad_rating"
BAD_ID = "bad_id"


def usable(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows whose rating is neither NULL nor NaN."""
    return df.where(is_number(rating))


def ids_in_range(user: str = "userId", item: str = "movieId") -> Column:
    """Both ids lie in 1 .. 2^31-1, so they fit the int ids a factor model uses."""
    return F.col(user).between(1, MAX_INT_ID) & F.col(item).between(1, MAX_INT_ID)


#: Ratings whose groups a task holds at once, on average.
ROWS_PER_TASK = 1 << 20


def spread(df: DataFrame, ratings: DataFrame, *keys: str) -> DataFrame:
    """``df``, made from ``ratings``, dealt by ``keys`` into as many partitions as the ratings need.

    Groups with few rows each gain nothing from being combined before a shuffle, and the
    tasks that read the table would hold one for nearly every row of a large file.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-ratings.count() // ROWS_PER_TASK)), *keys)


def half_star(rating: str = "rating") -> Column:
    """Rating is one of 0.5, 1.0, ..., 5.0."""
    twice = F.col(rating).cast("double") * 2
    return (twice == F.floor(twice)) & twice.between(1, 10)


def rejection_reason(rating: str = "rating", user: str = "userId", item: str = "movieId") -> Column:
    """First failed check of a rating row, or NULL for a valid row."""
    return (
        F.when(~is_number(rating), F.lit(NULL_RATING))
        .when(~half_star(rating), F.lit(BAD_RATING))
        .when(~ids_in_range(user, item), F.lit(BAD_ID))
    )


def validate(df: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for valid rows, else why the row is rejected."""
    return df.withColumn("reason", rejection_reason())


def typed_valid(checked: DataFrame) -> DataFrame:
    """Valid rows with int ids, float rating, bigint time and ``rating_time``."""
    return checked.where(F.col("reason").isNull()).select(
        F.col("userId").cast("int").alias("userId"),
        F.col("movieId").cast("int").alias("movieId"),
        F.col("rating").cast("float").alias("rating"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        utc_seconds_to_timestamp("timestamp").alias("rating_time"),
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected rows with their original values and reason."""
    return checked.where(F.col("reason").isNotNull())


def latest_per_pair(df: DataFrame, keys=("userId", "movieId")) -> DataFrame:
    """One row per key: the largest timestamp, then the largest rating.

    Arrival order never matters; exact repeats collapse.
    """
    best = F.max(F.struct(F.col("timestamp"), F.col("rating"))).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, F.col("_b.rating").alias("rating"), F.col("_b.timestamp").alias("timestamp"))


def repeated_ratings(df: DataFrame) -> DataFrame:
    """(user, title) pairs rated more than once: rows, distinct usable values,
    first and last time."""
    value = F.when(is_number("rating"), F.col("rating"))
    out = df.groupBy("userId", "movieId").agg(
        F.count("*").alias("rows"),
        F.countDistinct(value).alias("distinct_ratings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return out.where(F.col("rows") > 1)


def rating_value_histogram(df: DataFrame) -> DataFrame:
    return usable(df).groupBy("rating").count().orderBy("rating")


def ratings_per_year(df: DataFrame) -> DataFrame:
    """Ratings, active users, rated titles and mean rating per UTC year."""
    out = usable(df).groupBy(utc_year("timestamp").alias("year")).agg(
        F.count("*").alias("ratings"),
        F.countDistinct("userId").alias("users"),
        F.countDistinct("movieId").alias("titles"),
        F.avg("rating").alias("mean_rating"),
    )
    return out.orderBy("year")


def movie_rating_stats(df: DataFrame) -> DataFrame:
    """Per title: ratings, raters, mean, sample deviation, first and last time."""
    return spread(usable(df), df, "movieId", "userId").groupBy("movieId").agg(
        F.count("*").alias("ratings"),
        F.countDistinct("userId").alias("users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def user_activity_stats(df: DataFrame) -> DataFrame:
    """Per user: ratings, titles, mean rating, first and last time."""
    return spread(usable(df), df, "userId", "movieId").groupBy("userId").agg(
        F.count("*").alias("ratings"),
        F.countDistinct("movieId").alias("titles"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def top_rated(stats: DataFrame, min_ratings: int = 50, k: int = 100) -> DataFrame:
    """Best mean rating among titles rated at least ``min_ratings`` times."""
    order = [F.desc("mean_rating"), F.desc("ratings"), F.asc("movieId")]
    top = stats.where(F.col("ratings") >= min_ratings).orderBy(*order).limit(k)
    ranked = with_row_rank(top, order)
    return ranked.select(F.col("rank").cast("int"), "movieId", "ratings", "mean_rating")


def per_title_counts(df: DataFrame) -> DataFrame:
    """Rows and distinct users per movieId over all rows, NULL ratings included."""
    return df.groupBy("movieId").agg(F.count("*").alias("ratings"), F.countDistinct("userId").alias("users"))


def rating_sessions(df: DataFrame, gap: int = 1800) -> DataFrame:
    """``userId, session, start_time, end_time, ratings, titles``: each user's usable ratings,
    split where more than ``gap`` seconds pass without one."""
    by_time = Window.partitionBy("userId").orderBy("timestamp")
    rows = usable(df).select("userId", "movieId", "timestamp")
    # Rows of one second stay together, so sums per second leave fewer rows to order.
    seconds = rows.groupBy("userId", "timestamp").agg(F.count("*").alias("n"), F.collect_set("movieId").alias("movies"))
    starts = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(by_time) > gap, F.lit(True))
    numbered = seconds.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time).cast("int"))
    return numbered.groupBy("userId", "session").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.sum("n").alias("ratings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("movies")))).cast("bigint").alias("titles"),
    )
