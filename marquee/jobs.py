"""Every end-to-end job by name, each a function of ``(spark, root)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog_reports, credits_reports, explore, ratings_reports, recommender, warehouse
from marquee.streaming import model_error
from marquee.streaming import ratings as streams

Job = Callable[[SparkSession, str], DataFrame]


def _public(module, names: list[str]) -> dict[str, Job]:
    return {name: getattr(module, name) for name in names}


JOBS: dict[str, Job] = {
    **_public(catalog_reports, [
        "prepare_catalog", "cleaning_audit", "table_inventory", "missing_value_profile", "duplicate_groups",
        "duplicate_row_total", "collection_map_keys", "numeric_summary", "numeric_summary_approx",
        "numeric_histograms", "runtime_density", "correlation_matrix", "title_genres", "title_countries",
        "title_companies", "title_profit", "titles_per_year", "titles_per_country", "titles_per_collection",
        "genre_frequency", "genre_year_counts", "titles_per_company", "keyword_frequency", "most_voted",
        "top_by_budget", "top_by_revenue", "biggest_losses", "money_labels", "yearly_money_totals",
        "titles_without_credits", "revenue_drivers",
    ]),
    "explore_catalog_report": explore.explore_catalog_report,
    **_public(ratings_reports, [
        "repeated_ratings", "latest_rating_per_pair", "rating_value_histogram", "ratings_per_year",
        "movie_rating_stats", "user_activity_stats", "top_rated_movies", "dangling_ratings",
        "ratings_with_titles", "genre_rating_stats", "rating_vote_agreement", "rating_id_coverage",
        "user_genre_affinity", "user_rating_sessions",
    ]),
    **_public(warehouse, ["register_source_tables", "build_warehouse", "ingest_ratings", "csv_round_trip", "upsert_ratings", "save_new_table"]),
    **_public(recommender, [
        "split_ratings", "als_factors", "predict_test_ratings", "als_test_rmse", "recommend_items_for_users",
        "recommend_users_for_items", "recommendations_with_titles", "train_recommender", "publish_recommendations", "recommend_for_new_users",
        "similar_titles", "recommendation_quality", "tune_recommender",
    ]),
    **_public(streams, [
        "stream_ratings_ingest", "stream_current_ratings", "stream_movie_rating_counts", "stream_daily_rating_counts",
    ]),
    "stream_model_error": model_error.stream_model_error,
    **_public(credits_reports, ["title_keywords", "director_rating_stats", "cast_title_counts", "director_actor_pairs", "titles_sharing_keywords"]),
}
