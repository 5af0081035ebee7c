"""From raw documents to training tokens, in stages that are each stored.

Toxic documents go, then runs of lines that came up before, then near copies; the
rest is mixed to source weights and turned into SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jaccard, lines, mixing, pieces, toxicity
from marquee.llm.queries import read, vocabulary
from marquee.llm.storage import saved


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score under one half; the scores are learnt from the table of labels."""
    model = toxicity.fit(read(spark, root, "documents"), read(spark, root, "labels"))
    return toxicity.score_texts(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def without_repeated_runs(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that an earlier place has."""
    return lines.drop_repeated_runs(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    return jaccard.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return pieces.encode_pieces(docs, vocabulary())


#: Name and function of each stage; a function takes (session, documents, folder of tables).
STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_runs),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table of documents; each stage's result is stored before the next."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
