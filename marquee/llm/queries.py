"""The operators applied to whole tables: functions of a session and a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import alignment, byte_pairs, html_text, jaccard, lines, mixing, phrases, pieces, quality, sharding, substrings, toxicity, vectors
from marquee.llm.storage import saved


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def line_frequency_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.quality_verdicts(read(spark, root, "documents"))


def jump_hash_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, for 40 shards and for 41."""
    return sharding.assign_shards(read(spark, root, "documents"), 40)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.mix_sources(read(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return jaccard.near_copies(read(spark, root, "documents"), width=4, percent=85)


def vocabulary(name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a vocabulary file in the folder TOKENIZER_DIR, by default of a SentencePiece model."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_pieces(read(spark, root, "documents"), vocabulary())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    return toxicity.toxicity(read(spark, root, "documents"), read(spark, root, "labels"))


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of lines that came up before."""
    return lines.drop_repeated_runs(read(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, root, "pages"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more."""
    return vectors.near_vectors(read(spark, root, "embeddings"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice."""
    return substrings.remove_repeats(read(spark, root, "documents"), length=200)


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the byte-level BPE ids of every document, and digest of what they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = read(spark, root, "documents").select("doc_id", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
    decoded = byte_pairs.token_bytes(F.col("ids"), ranks)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_pairs.ids_sha256("ids").alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual those matches are."""
    docs = alignment.align(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    docs = saved(docs.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")))
    docs = docs.withColumn("support", alignment.link_support(F.col("links"), alignment.link_counts(docs)))
    n_links = F.size("links").cast("long")
    return docs.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "support.n_best", "support.count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words of each language."""
    return phrases.collocations(read(spark, root, "documents"))
