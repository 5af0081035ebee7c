"""Grouped and ranked catalog reports.

Every ranking carries a total order (ties broken by id or group key) so the
same input always gives the same rows, and every top-k keeps its ``limit`` in
the plan, where Spark runs it as a per-partition top-k followed by a small
merge instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.literals import COMPANIES, COUNTRIES, GENRES, parse_list, parse_map
from marquee.functions.money import money_label
from marquee.functions.values import release_year, whole_number
from marquee.operators.cleaning import with_profit
from marquee.operators.nested import explode_list


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Order a report and optionally keep its first ``k`` rows."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def _id_order(id_col: str = "id_ori", title_col: str = "original_title") -> list[Column]:
    return [whole_number(id_col).asc_nulls_last(), F.col(title_col).asc_nulls_last(), F.col(id_col).asc_nulls_last()]


def year_or_zero(date_col: str = "release_date") -> Column:
    """Release year, or 0 when the date is not a valid ``yyyy-MM-dd`` date."""
    return F.coalesce(release_year(date_col), F.lit(0)).cast("int")


def titles_per_year(catalog: DataFrame) -> DataFrame:
    """Titles per release year, ascending; unparseable dates count as year 0."""
    dated = catalog.where(F.col("release_date").isNotNull())
    counts = dated.groupBy(year_or_zero().alias("release_year")).count()
    return counts.orderBy("release_year")


def genre_entries(catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per genre element (``genre_id``, ``genre``) of each catalog row."""
    return explode_list(catalog, parse_list("genres", GENRES), keep, [("id", "genre_id"), ("name", "genre")])


def title_genres(catalog: DataFrame) -> DataFrame:
    """``id_ori, title, genre_id, genre`` for every listed genre."""
    out = genre_entries(catalog, ["id_ori", "title"])
    return out.withColumn("genre_id", F.col("genre_id").try_cast("int"))


def title_countries(catalog: DataFrame) -> DataFrame:
    """``id_ori, original_title, cntry_code, cntry_name`` for every listed
    production country of rows whose country names are not empty."""
    rows = catalog.where(F.col("production_countries_values") != "")
    return explode_list(
        rows,
        parse_list("production_countries", COUNTRIES),
        ["id_ori", "original_title"],
        [("iso_3166_1", "cntry_code"), ("name", "cntry_name")],
    )


def title_companies(catalog: DataFrame) -> DataFrame:
    """``id_ori, title, company_id, company`` for every listed company."""
    out = explode_list(
        catalog, parse_list("production_companies", COMPANIES), ["id_ori", "title"], [("id", "company_id"), ("name", "company")]
    )
    return out.withColumn("company_id", F.col("company_id").try_cast("bigint")).select(
        "id_ori", "title", "company_id", "company"
    )


def titles_per_country(catalog: DataFrame, k: int | None = None) -> DataFrame:
    """Entries per (code, name); a co-production counts once per listed country."""
    entries = title_countries(catalog).select(F.col("cntry_code").alias("code"), F.col("cntry_name").alias("name"))
    counts = entries.groupBy("code", "name").count()
    return ranked(counts, [F.desc("count"), F.asc_nulls_last("code"), F.asc_nulls_last("name")], k)


def collection_name(c: str = "belongs_to_collection") -> Column:
    return parse_map(c).getItem("name")


def titles_per_collection(catalog: DataFrame, k: int | None = 20) -> DataFrame:
    """Titles per non-NULL collection name, most first."""
    name = F.col("name") if "name" in catalog.columns else collection_name()
    counts = catalog.select(name.alias("name")).where(F.col("name").isNotNull()).groupBy("name").count()
    return ranked(counts, [F.desc("count"), F.asc("name")], k)


def genre_frequency(catalog: DataFrame, k: int | None = None) -> DataFrame:
    """Genre entries per name, most first, the Unknown placeholder included."""
    counts = genre_entries(catalog).groupBy("genre").count()
    return ranked(counts, [F.desc("count"), F.asc_nulls_last("genre")], k)


def genre_year_counts(catalog: DataFrame) -> DataFrame:
    """Genre entries per (release_year, genre) for dated catalog rows."""
    dated = catalog.where(F.col("release_date").isNotNull()).withColumn("release_year", year_or_zero())
    return genre_entries(dated, ["release_year"]).groupBy("release_year", "genre").count()


def titles_per_company(catalog: DataFrame, k: int | None = None) -> DataFrame:
    """Company entries per name, most first, the Unknown placeholder included."""
    counts = title_companies(catalog).groupBy("company").count()
    return ranked(counts, [F.desc("count"), F.asc_nulls_last("company")], k)


def keyword_frequency(keywords: DataFrame, k: int | None = None) -> DataFrame:
    """Keyword entries per name with the number of distinct titles tagged."""
    entries = explode_list(keywords, parse_list("keywords", GENRES), ["id"], [("name", "keyword")])
    counts = entries.groupBy("keyword").agg(F.count("*").alias("count"), F.countDistinct("id").alias("titles"))
    return ranked(counts, [F.desc("count"), F.asc_nulls_last("keyword")], k)


def most_voted(catalog: DataFrame, k: int = 21) -> DataFrame:
    top = ranked(catalog, [F.desc_nulls_last("vote_count"), *_id_order()], k)
    return top.select("id_ori", "original_title", "vote_count", "vote_average")


def top_by_budget(catalog: DataFrame, k: int = 10) -> DataFrame:
    top = ranked(catalog, [F.desc_nulls_last("budget"), *_id_order()], k)
    return top.select("id_ori", "original_title", "budget", "revenue")


def top_by_revenue(catalog: DataFrame, k: int = 10) -> DataFrame:
    top = ranked(catalog, [F.desc_nulls_last("revenue"), *_id_order()], k)
    return top.select("id_ori", "original_title", "revenue", "budget")


def title_profit(catalog: DataFrame) -> DataFrame:
    return with_profit(catalog).select("id_ori", "original_title", "revenue", "budget", "profit_loss")


def biggest_losses(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Titles with some revenue that earned less than their budget, worst first."""
    losses = title_profit(catalog).where((F.col("revenue") > 0) & (F.col("profit_loss") < 0))
    return ranked(losses, [F.asc("profit_loss"), *_id_order()], k)


def with_money_labels(df: DataFrame, cols: Sequence[str] = ("budget", "revenue")) -> DataFrame:
    return df.withColumns({f"{c}_label": money_label(c) for c in cols})


def money_labels(catalog: DataFrame) -> DataFrame:
    return with_money_labels(catalog.select("id_ori", "budget", "revenue"))


def yearly_money_totals(catalog: DataFrame) -> DataFrame:
    """Titles, budget, revenue and profit totals and losses per release year."""
    dated = with_profit(catalog.where(F.col("release_date").isNotNull()))
    loss = (F.col("revenue") > 0) & (F.col("profit_loss") < 0)
    return dated.groupBy(year_or_zero().alias("release_year")).agg(
        F.count("*").alias("titles"),
        F.coalesce(F.sum("budget"), F.lit(0)).cast("bigint").alias("budget_total"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue_total"),
        F.sum("profit_loss").cast("bigint").alias("profit_total"),
        F.count_if(loss).alias("losses"),
    )


def with_row_rank(top: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
