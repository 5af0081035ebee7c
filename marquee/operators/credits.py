"""Cast, crew and keyword lists: flattening and people-level statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.literals import KEYWORDS, list_of, parse_list
from marquee.operators.nested import explode_list
from marquee.operators.ratings import usable

# Fields read from crew and cast list elements.
CREW = list_of("department", "job", "name")
CAST = list_of("character", "name")
CREW_IDS = list_of("id", "job", "name")
CAST_IDS = list_of("id", "name")

#: Pairs of titles that one task holds, on average.
PAIRS = 1 << 20


def title_keywords(keywords: DataFrame) -> DataFrame:
    """``id, keyword_id, keyword`` for every listed keyword of every row."""
    out = explode_list(keywords, parse_list("keywords", KEYWORDS), ["id"], [("id", "keyword_id"), ("name", "keyword")])
    return out.withColumn("keyword_id", F.col("keyword_id").try_cast("bigint"))


def crew_members(credits: DataFrame) -> DataFrame:
    """``id, department, job, name`` for every crew list element."""
    return explode_list(
        credits, parse_list("crew", CREW), ["id"], [("department", "department"), ("job", "job"), ("name", "name")]
    )


def cast_members(credits: DataFrame) -> DataFrame:
    """``id, name, character`` for every cast list element."""
    return explode_list(credits, parse_list("casts", CAST), ["id"], [("name", "name"), ("character", "character")])


def director_rating_stats(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director: distinct titles directed, ratings of those titles and
    their mean.  Ratings are summed per title first, so the join sees one row
    per title; a title listed twice for a director counts once."""
    directed = crew_members(credits).where(F.col("job") == "Director").select(
        F.col("name").alias("director"), F.col("id").alias("title_id")
    ).where(F.col("director").isNotNull() & F.col("title_id").isNotNull()).distinct()
    per_title = usable(ratings).groupBy("movieId").agg(
        F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total")
    )
    joined = directed.join(per_title, F.col("title_id") == F.col("movieId"), "left")
    return joined.groupBy("director").agg(
        F.countDistinct("title_id").alias("titles"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def cast_title_counts(credits: DataFrame) -> DataFrame:
    """Distinct titles per cast member name, most first."""
    pairs = cast_members(credits).select("name", "id").where(F.col("id").isNotNull()).distinct()
    counts = pairs.groupBy("name").agg(F.count("*").alias("titles"))
    return counts.orderBy(F.desc("titles"), F.asc_nulls_last("name"))


def director_actor_pairs(credits: DataFrame, least: int = 2) -> DataFrame:
    """Directors and actors, told apart by id, who share ``least`` titles or more, most first.

    Names are the smallest that the person has in that role.  Pairs are made within a
    title only, so their number is bounded by its cast.
    """
    crew = explode_list(credits, parse_list("crew", CREW_IDS), ["id"], [("id", "person"), ("job", "job"), ("name", "name")])
    cast = explode_list(credits, parse_list("casts", CAST_IDS), ["id"], [("id", "person"), ("name", "name")])

    def people(rows: DataFrame, role: str) -> tuple[DataFrame, DataFrame]:
        rows = rows.select("id", F.col("person").try_cast("bigint").alias(f"{role}_id"), "name").where(F.col(f"{role}_id").isNotNull())
        return rows.select("id", f"{role}_id").distinct(), rows.groupBy(f"{role}_id").agg(F.min("name").alias(role))

    (directed, directors), (acted, actors) = people(crew.where("job = 'Director'"), "director"), people(cast, "actor")
    pairs = directed.join(acted, "id").where("director_id <> actor_id").groupBy("director_id", "actor_id").agg(F.count("*").alias("titles"))
    named = pairs.where(F.col("titles") >= least).join(directors, "director_id").join(actors, "actor_id")
    return named.select("director_id", "actor_id", "director", "actor", "titles").orderBy(F.desc("titles"), "director_id", "actor_id")


def titles_sharing_keywords(keywords: DataFrame, k: int = 10, frequent: int = 1000) -> DataFrame:
    """``id, rank, similar_id, shared, similarity``: the ``k`` titles with the most similar
    keyword sets (keywords in both over keywords in either), ties by id.

    Titles meet over each keyword that at most ``frequent`` titles have.  Those that share
    only more frequent ones are just as similar as any title with the same frequent keywords
    and as many in all, so of each such combination the ``k`` with the fewest keywords do.
    """
    listed = title_keywords(keywords).where("id IS NOT NULL AND keyword_id IS NOT NULL").select("id", "keyword_id").distinct()
    sets = listed.groupBy("id").agg(F.sort_array(F.collect_list("keyword_id")).alias("set")).withColumn("size", F.size("set"))
    held = listed.groupBy("keyword_id").agg(F.count("*").alias("held"))
    rare = listed.join(held.where(F.col("held").between(2, frequent)), "keyword_id").select("keyword_id", "id")
    met = rare.join(rare.withColumnRenamed("id", "similar_id"), "keyword_id").select("id", "similar_id")

    common = listed.join(held.where(F.col("held") > frequent), "keyword_id").groupBy("id").agg(F.sort_array(F.collect_list("keyword_id")).alias("common"))
    fewest = Window.partitionBy("common").orderBy("size", "similar_id")
    best = common.join(sets.select("id", "size"), "id").withColumnRenamed("id", "similar_id")
    best = best.withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)  # one may be the title itself
    parts = common.select("common").distinct().select("common", F.explode("common").alias("keyword_id"))
    touching = parts.join(parts.withColumnRenamed("common", "other"), "keyword_id").select("common", "other").distinct()

    # Lists of keywords take little room, but many pairs come from them: tasks are as many as the pairs need.
    near = held.where(F.col("held").between(2, frequent)).agg(F.sum(F.col("held") * F.col("held")))
    further = common.groupBy("common").agg(F.count("*").alias("titles")).join(touching, "common").agg(F.sum("titles") * (k + 1))
    tasks = 1 + sum(row[0] or 0 for row in near.union(further).collect()) // PAIRS
    far = common.join(touching, "common").repartition(tasks, "other").join(best.select(F.col("common").alias("other"), "similar_id"), "other").select("id", "similar_id")

    pairs = met.union(far).where("id <> similar_id").repartition(tasks, "id").distinct()
    pairs = pairs.join(sets, "id").join(sets.toDF("similar_id", "similar_set", "similar_size"), "similar_id")
    shared = F.size(F.array_intersect("set", "similar_set")).cast("bigint")
    pairs = pairs.select("id", "similar_id", shared.alias("shared"), (F.col("size") + F.col("similar_size")).alias("both"))
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared")))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "similar_id", "shared", "similarity")
