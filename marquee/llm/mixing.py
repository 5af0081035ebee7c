"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget from its weight.  As many whole passes over the
source as fit come first.  The rest of the budget goes to documents in the order
of exponential keys that are scaled by quality, so better texts come earlier,
up to the place where the running sum of words meets the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.checkpoints import checkpoint_root

#: Documents of a source that a bin of keys holds on average; one task sorts a bin.
BIN_ROWS = 2000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """A simple quality weight from 0.05 to 1: the squared share of characters that are no symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}=\\", ""))
    return F.coalesce(F.greatest(F.lit(0.05), F.pow(1 - symbols / F.greatest(F.length(text), F.lit(1)), F.lit(2.0))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``).

    Sources by code point, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  None gets over ``most`` times its size; the excess
    goes to the others by weight.  Works on one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    ordered = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")))
    # Sources fill up in the order of size per weight: the level is the first at which the next one is not full.
    order = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    level = (F.sum("source_size").over(everything) * share - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ordered = ordered.withColumn("level", level).withColumn("stays", F.col("level") * F.col("weight") < F.col("source_size") * most)
    level = F.min(F.when(F.col("stays"), F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    capped = F.col("source_size") * most
    return ordered.select("source", "source_size", F.coalesce(F.least(level * F.col("weight"), capped), capped).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 17, quality: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` with the words that the mix takes from it; see ``passes``."""
    return passes(docs, weights, share, most, seed, quality).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    ``docs`` must give its rows in the same partitions each time it is read, as a
    table does.
    """
    row = "_row_of_mix"
    times = passes(docs, weights, share, most, seed).where("taken > 0").select(F.col("place").alias(row), F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(times.select(row), row).select(*[F.col(f"`{c}`") for c in docs.columns])


def passes(docs: DataFrame, weights: tuple[float, ...], share: float, most: int, seed: int, quality: Column | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs``, which ``place`` numbers.

    ``taken`` is a whole number of passes over the document times its ``size`` in
    words, at most ``most`` passes.  Keys depend on ``doc_id``, text and ``seed``
    alone, so reruns agree.  Rows without words take nothing.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text").cast("string")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64(text)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = plain_share(text) if quality is None else quality
    rows = docs.select("doc_id", F.col("source").cast("string"), word_count(text).alias("size"), (-F.log(uniform) / weight).alias("key"), F.monotonically_increasing_id().alias("place")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.drop("n"), weights, share, most)
    plan = (
        sources.select(F.col("source").alias("s"), "n").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
        .withColumn("bins", F.ceil(F.col("n") / BIN_ROWS)).checkpoint()
    )
    # Keys fall into bins in their order, about evenly; a bin starts at the words of those before it.
    bin_ = F.floor((1 - F.exp(-F.col("key"))) * F.col("bins")).cast("long")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn("bin", bin_)
    before = Window.partitionBy("s").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("s", "bin").agg(F.sum("size").alias("words")).select(F.col("s").alias("t"), F.col("bin").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    running = Window.partitionBy("s", "bin").orderBy("key", "doc_id", "size", "place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("offset") + F.col("within")
    # The document at the edge belongs to the mix if at least half of it lies within the budget.
    extra = (end - F.col("size") / 2 <= F.col("rest")) & (F.col("rest") > 0)
    return (
        rows.withColumn("within", F.sum("size").over(running))
        .join(sums, F.col("s").eqNullSafe(F.col("t")) & (F.col("bin") == F.col("b")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("passes") + extra.cast("long"))).cast("long").alias("taken"), F.col("s").alias("source"), "place")
    )
