"""Collocations: phrases whose words stand together far more often than apart.

Texts are gathered to shards, and each shard's words, as numbers, get an FM-index: the
rows of its sorted suffixes, and for each row that of the suffix one word later.  All
places of a phrase are one interval of rows.  Extending every interval by the words that
stand to its left gives the next longer phrases with their counts.  Counts are summed
across shards.

A phrase is never more frequent than its parts.  So rare words and, from three words
on, rare pairs are taken out before a shard is indexed.  Tasks know them by bitmaps of
fixed size, in which strangers may share a bit: that costs work, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.llm.jaccard import bitmap, in_bitmap
from marquee.llm.storage import saved
from marquee.llm.text import LOWER, mix, slices

#: Bytes of text in a shard, unless 256 rows or one text are longer.
SHARD_BYTES = 8 << 20
#: Bits of the bitmaps of frequent words and pairs: 8 MB.
FILTER_BITS = 1 << 26

_STOP = np.zeros(256, bool)  # ends a piece of text; no phrase crosses it
_STOP[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAP = _STOP.copy()
_GAP[[*b" \t"]] = True


class Words:
    """The words of some texts: their bytes, each with a space behind it, and where pieces start."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        data, starts = [np.zeros(0, np.uint8)], [np.zeros(0, bool)]
        for _, part in slices(texts):
            inside = ~_GAP[part.data]
            kept = inside.copy()
            kept[1:] |= inside[:-1]
            data.append(np.where(inside, LOWER[part.data], 32)[kept].astype(np.uint8))
            first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
            piece = np.cumsum(_STOP[part.data])[first]
            starts.append(np.diff(piece, prepend=-1) != 0)
        self.data, self.starts = np.concatenate(data), np.concatenate(starts)
        self.bounds = np.append(0, np.flatnonzero(self.data == 32) + 1)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)])
        words = words.dictionary_encode()
        self.ids, self.different = words.indices.to_numpy(), words.dictionary

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The texts of the phrases of ``size`` words from the given ones on."""
        starts, ends = self.bounds[first], self.bounds[first + size] - 1
        bounds = np.append(0, np.cumsum(ends - starts))
        places = np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(self.data[places]))


class SuffixIndex:
    """An FM-index of sequences of numbers from 1 on, each behind a 0."""

    def __init__(self, text: np.ndarray) -> None:
        zeros = np.flatnonzero(text == 0)
        rank = text + len(zeros)
        rank[zeros] = np.arange(len(zeros))  # each 0 differs, so no two suffixes are equal
        #: Start of the suffix of each row.
        self.order = np.argsort(rank, kind="stable")
        rows, symbols = np.arange(len(text)), rank[self.order]
        rank = np.empty(len(text), np.int64)
        step, changes = 1, np.append(True, symbols[1:] != symbols[:-1])
        while True:
            starts = rows[changes]
            rank[self.order[rows]] = starts[np.cumsum(changes) - 1]
            tied = ~(changes & np.append(changes[1:], True))
            rows = rows[tied]
            if not len(rows):
                break
            at = self.order[rows]
            key = rank[at] * len(text) + rank[at + step]
            by = np.argsort(key, kind="stable")
            self.order[rows], key = at[by], key[by]
            changes = np.append(True, key[1:] != key[:-1])
            step *= 2
        #: The first number of each row's suffix, and the row of the suffix behind it.
        self.first = text[self.order]
        self.behind = rank[(self.order + 1) % len(text)]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: place and count of every different phrase."""
        interval, whole = np.zeros(len(self.first), np.int64), np.ones(len(self.first), bool)
        for size in range(1, longest + 1):
            # Rows are sorted, so those that put the same number before the same phrase adjoin.
            before, whole = interval[self.behind], whole[self.behind] & (self.first > 0)
            new = np.append(True, (self.first[1:] != self.first[:-1]) | (before[1:] != before[:-1]) | (whole[1:] != whole[:-1]))
            interval = np.cumsum(new) - 1
            rows = np.flatnonzero(new)
            counts = np.diff(np.append(rows, len(new)))
            yield size, self.order[rows[whole[rows]]], counts[whole[rows]]


def _hashes(phrases: pa.Array) -> np.ndarray:
    """A 64-bit number for each word or pair of words."""
    out = [np.zeros(0, np.uint64)]
    for _, texts in slices(phrases):
        starts, ends, first = texts.words()
        words = texts.word_hashes(starts, ends)
        pair = np.diff(first) > 1
        found = words[first[:-1]]
        found[pair] = _pairs(found[pair], words[first[:-1][pair] + 1])
        out.append(found)
    return np.concatenate(out)


@F.arrow_udf(LongType())
def _hash_column(phrases: pa.Array) -> pa.Array:
    return pa.array(_hashes(phrases).view(np.int64))


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(31) + b)


def _rows(words: Words, first: np.ndarray, size: int, counts: np.ndarray, lang: str) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(first), 100_000):
        part = words.phrases(first[at : at + 100_000], size).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), part, pa.array(counts[at : at + 100_000].astype(np.int64))], ["lang", "phrase", "n"])


def _count_words(words: Words, lang: str) -> Iterator[pa.RecordBatch]:
    """Each word with its count, and all of them under the empty phrase."""
    _, first = np.unique(words.ids, return_index=True)
    yield from _rows(words, first, 1, np.bincount(words.ids), lang)
    yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "n": [len(words.ids)]})


def _count_phrases(words: Words, lang: str, sizes: range, frequent: np.ndarray, pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each phrase of the given numbers of words that may be frequent, with its count."""
    if not len(words.ids):
        return
    hashes = _hashes(words.different.cast(pa.large_string()))
    held = in_bitmap(frequent, hashes)[words.ids]
    joined = ~words.starts & held & np.append(False, held[:-1])  # to the word before
    if pairs is not None:
        known = hashes[words.ids]
        joined[1:] &= in_bitmap(pairs, _pairs(known[:-1], known[1:]))
    run = np.cumsum(~joined)
    long = np.bincount(run)[run] >= sizes[0]
    at = np.flatnonzero(long)
    if not len(at):
        return
    place = np.arange(len(at)) + np.cumsum(~joined[at])
    text, word = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    text[place], word[place] = words.ids[at] + 1, at
    for size, first, counts in SuffixIndex(text).phrases(sizes[-1]):
        if size in sizes:
            yield from _rows(words, word[first], size, counts, lang)


def _in_shards(batches: Iterator[pa.RecordBatch], count) -> Iterator[pa.RecordBatch]:
    """``count`` over the words of each language of each shard."""

    def counted(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        langs = table.column("lang").combine_chunks().dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            yield from count(Words(table.column("text").filter(pa.array(langs.indices.to_numpy() == i))), lang)

    parts, size = [], 0
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            if parts and size + part.nbytes > SHARD_BYTES:
                yield from counted(parts)
                parts, size = [], 0
            parts.append(part)
            size += part.nbytes
    if parts:
        yield from counted(parts)


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``n`` of all phrases that occur ``least`` times in a language.

    The empty phrase has the number of all words.  Capitals A-Z count as small
    letters.  Words end at spaces and tabs, phrases also at line ends and ``.,;:!?``.
    A null language is ``und``; null texts have no words.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def summed(count) -> DataFrame:
        found = docs.mapInArrow(partial(_in_shards, count=count), "lang string, phrase string, n long")
        return saved(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))

    def known(phrases: DataFrame) -> np.ndarray:
        return bitmap(phrases.where("phrase <> ''").select(_hash_column("phrase").alias("hash")), "hash", FILTER_BITS)

    words = summed(_count_words)
    out, frequent, pairs = words, known(words), None
    for sizes in (range(2, 3), range(3, longest + 1)):
        if sizes and sizes[-1] <= longest:
            more = summed(partial(_count_phrases, sizes=sizes, frequent=frequent, pairs=pairs))
            out, pairs = out.union(more), known(more) if longest > 2 else None
    return out.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("size"), "n")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language by how firmly they hold together.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.  A phrase
    that occurs ``a`` times is cut where this scores least: two million times ``a``, divided by
    the counts ``l`` and ``r`` of both parts, rounded down; of equal cuts the first counts.  A
    phrase goes if a longer one around it occurs at least ``absorbed`` per cent as often.
    Equal scores are ranked by ``a``, then by phrase.  See ``phrase_counts`` for the words.
    """
    counts = saved(phrase_counts(docs, longest, least))
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    head = F.array_join(F.slice(F.split("phrase", " "), F.lit(1), F.col("cut")), " ")
    cuts = cuts.withColumn("head", head).withColumn("tail", F.substr("phrase", F.length("head") + 2))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
    # A longer phrase around two words or more is at most as frequent as one of one word more.
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, F.lit(1), F.col("size") - 1), F.slice(words, F.lit(2), F.col("size") - 1))
    around = candidates.where("size > 2").select("lang", F.explode(inner).alias("inner"), F.col("a").alias("around"))
    around = around.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("around").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"around IS NULL OR 100 * around < {absorbed} * a"))
    kept = kept.select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of a part of each language, so that no task ranks a whole one.
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", F.col("n"))
    return kept.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
