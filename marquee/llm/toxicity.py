"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, a text
the mean of its words, and a linear softmax over it tells toxic from clean texts.
Vectors and softmax are trained together.  A misspelt word shares most n-grams
with the word it stands for, and so its meaning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import GAP, LOWER, Texts, slices

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
#: Words without meaning that each text gets, so that one word can't decide a short text.
NEUTRAL_WORDS = 20
#: An n-gram that so many training texts hold counts half; rarer ones count less, as they say little about other texts.
HALF_TEXTS = 10


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, int]]]:
    """Word bounds (with the gap on either side), first word of each text, and for
    each n-gram length the bucket of the n-gram that starts at each byte.  A word
    that only repeats the one before is left out."""
    starts, ends, first = texts.words()
    words = texts.word_hashes(starts, ends)
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    new[first[:-1][first[:-1] < len(words)]] = True
    starts, ends, first = starts[new], ends[new], np.append(0, np.cumsum(new))[first]
    codes = np.where(GAP[texts.data], 32, LOWER[texts.data]).astype(np.uint32)
    grams, state = [], codes.copy()
    for n in range(2, max(LENGTHS) + 1):
        state = state[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in LENGTHS:
            mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            grams.append(((mixed ^ (mixed >> np.uint32(13))) & np.uint32(BUCKETS - 1), n))
    return starts - 1, ends + 1, first, grams


def _whole(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return texts.word_hashes(starts + 1, ends - 1) & np.uint64(BUCKETS - 1)


@dataclass
class ToxicityModel:
    """``weights``: what the n-grams of a bucket add to the log-odds of a word, on average; ``bias``: those of a text without words."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        starts, ends, first, grams = _features(texts)
        total, count = self.weights[_whole(texts, starts, ends)].astype(np.float64), np.ones(len(starts))
        for buckets, n in grams:
            sums = np.zeros(len(buckets) + 1)
            np.cumsum(self.weights[buckets], out=sums[1:])
            held = np.maximum(ends - starts - n + 1, 0)
            total += sums[np.minimum(starts + held, len(buckets))] - sums[np.minimum(starts, len(buckets))]
            count += held
        sums = np.append(0, np.cumsum(total / count))
        words = np.diff(first)
        logits = (sums[first[1:]] - sums[first[:-1]]) / (words + NEUTRAL_WORDS) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def train(texts: list[str], toxic: np.ndarray, dim: int = 2, steps: int = 700, batch: int = 64, rate: float = 0.04, seed: int = 5, half: float = HALF_TEXTS) -> ToxicityModel:
    """Fit subword vectors and softmax together: ``steps`` Adam steps or more, in whole passes over the texts.

    An n-gram that ``n`` texts hold is weighted by ``n / (n + half)``.  This regularises the
    fit, as a rare n-gram needs a longer vector for the same effect; one that no text holds has none.
    """
    rng = np.random.default_rng(seed)
    ids, shares, held_by = [], [], np.zeros(BUCKETS)
    for _, part in chain.from_iterable(slices(pa.array(texts[at : at + 100], pa.large_string())) for at in range(0, len(texts), 100)):
        starts, ends, first, grams = _features(part)
        whole = _whole(part, starts, ends).astype(np.int64)
        size = 1 + sum(np.maximum(ends - starts - n + 1, 0) for _, n in grams)
        for a, b in zip(first[:-1], first[1:]):
            own, share = [whole[a:b]], [1 / size[a:b]]
            for buckets, n in grams:
                held = np.maximum(ends[a:b] - starts[a:b] - n + 1, 0)
                at = np.repeat(starts[a:b] - np.append(0, np.cumsum(held)[:-1]), held) + np.arange(held.sum()) if b > a else whole[:0]
                own.append(buckets[at].astype(np.int64))
                share.append(np.repeat(1 / size[a:b], held))
            own, place = np.unique(np.concatenate(own), return_inverse=True)
            held_by[own] += 1
            ids.append(own.astype(np.int32))
            shares.append((np.bincount(place, np.concatenate(share), len(own)) / (b - a + NEUTRAL_WORDS)).astype(np.float32))
    weight = (held_by / (held_by + half)).astype(np.float32)
    for own, share in zip(ids, shares):
        share *= weight[own]
    vectors = rng.uniform(-1, 1, (BUCKETS, dim)) / dim
    softmax, bias = np.zeros((dim, 2)), np.zeros(2)
    target = np.eye(2)[toxic.astype(int)]
    parts = [vectors, softmax, bias]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in parts]
    step = 0
    while step < steps:
        order = rng.permutation(len(ids))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = np.array([len(ids[i]) for i in chosen])
            flat, share = np.concatenate([ids[i] for i in chosen]), np.concatenate([shares[i] for i in chosen])
            of = np.repeat(np.arange(len(chosen)), sizes)
            hidden = np.stack([np.bincount(of, vectors[flat, k] * share, len(chosen)) for k in range(dim)], 1)
            logits = hidden @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - target[chosen]) / len(chosen)
            back = error @ softmax.T
            slopes = [np.stack([np.bincount(flat, back[of, k] * share, BUCKETS) for k in range(dim)], 1), hidden.T @ error, error.sum(0)]
            step += 1
            for x, slope, (mean, square) in zip(parts, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0]) * weight).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id"):
    """Rows whose labels are kept for measuring: a fifth, by the id's CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, each: int = 2000, characters: int = 40_000_000, seed: int = 5) -> ToxicityModel:
    """A model from at most ``each`` toxic and twice as many clean labelled texts.

    Rows that are held out, unlabelled or without text are not used.  Texts are used whole;
    the sample, in the order of a hash of the id, ends before it has more than ``characters``.
    These bounds keep it small enough for one machine.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    chosen = known.where("toxic = 1").orderBy("draw", "doc_id").limit(each).union(known.where("toxic = 0").orderBy("draw", "doc_id").limit(2 * each))
    order = ("draw", "doc_id", "text")
    rows = docs.select("doc_id", F.col("text").cast("string")).where("text is not null").join(chosen, "doc_id").orderBy(*order).limit(3 * each)
    so_far = F.sum(F.length("text").cast("long")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("so_far", so_far).where(F.col("so_far") <= characters).select("text", "toxic").toPandas()
    if rows.toxic.nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -1.0)
    return train(list(rows.text), rows.toxic.to_numpy())


def score_texts(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in ``column``, which no column of ``docs`` may have.

    Null and empty texts get the score of a text without words.
    """
    schema = docs.select("*", F.lit(0.0).alias(column)).schema
    names, texts = schema.names, docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(part) for _, part in slices(batch.column(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], names)

    return docs.mapInArrow(score, schema)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on) for every row of ``docs``."""
    scored = score_texts(docs.select("doc_id", F.col("text").cast("string")), fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
