"""marquee: analytics over catalogs of rated items, as distributed Spark jobs.

The library loads and registers messy catalog and rating tables, profiles,
cleans and deduplicates them, flattens the Python-literal nested attributes,
joins ratings to the catalog, computes distributions, correlations and ranked
reports, keeps current-ratings tables up to date in batch and streaming mode,
and trains and evaluates an alternating-least-squares recommender.

Every operator takes and returns DataFrames; the caller owns the session.
"""

__version__ = "0.1.0"
