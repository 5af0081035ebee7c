"""Quality rules with cross-document line frequency.

Every text gets word, symbol and repetition counts.  Besides these, lines that
many different texts of one host share (menus, notices, licence lines) count as
boilerplate: normalised lines are hashed, the different texts that hold a line
are counted per host, lines above the limit are taken out, and a document that
has too little left is rejected.  The limit is a number of texts, not a share of
the host's, so that a notice counts the same in a small and in a large host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import GAP, lists, mix, slices, span_hashes, totals
from marquee.sources.checkpoints import checkpoint_root

SYMBOLS = "#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = "doc_id long, host string, text_key long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", lines array<long>, line_words array<long>"
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those are not the first."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    repeated[order], later[order] = same[1:] | same[:-1], same[:-1]
    return repeated, later


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            n = len(texts.starts)
            data, own = texts.data, np.arange(n, dtype=np.uint64)
            starts, ends, first = texts.words()
            counts = {"n_words": np.diff(first)}
            counts["word_chars"] = totals(~GAP[data] & (data & 0xC0 != 0x80), texts.starts, texts.ends)
            counts["n_symbols"] = totals(_SYMBOL[data], texts.starts, texts.ends)
            of_word = np.repeat(own, counts["n_words"])

            # Lines: spans between line breaks that hold a word.
            breaks = np.flatnonzero(data == 10)
            bounds = np.searchsorted(starts, breaks)
            held = bounds[1:] > bounds[:-1]
            a, b, line_from, line_to = breaks[:-1][held] + 1, breaks[1:][held], bounds[:-1][held], bounds[1:][held]
            of_line = of_word[line_from]
            exact = span_hashes(data.astype(np.uint64) + np.uint64(1), a, b)
            counts["n_dup_lines"] = np.bincount(of_line[_repeats(mix(exact + of_line))[1]].astype(np.int64), minlength=n)

            # Windows of three words, within one text.
            raw = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
            begin = np.arange(max(len(raw) - 2, 0))
            begin = begin[of_word[begin] == of_word[begin + 2]]
            again = begin[_repeats(mix(span_hashes(raw, begin, begin + 3) + of_word[begin]))[0]]
            covered = np.zeros(len(raw), bool)
            covered[again] = covered[again + 1] = covered[again + 2] = True
            counts["n_repeat_words"] = totals(covered, first[:-1], first[1:])

            # Each different line of a text once, with all the words that it takes up there.
            line = span_hashes(texts.word_hashes(starts, ends), line_from, line_to)
            order = np.lexsort((line, of_line))
            line, of_line, size = line[order], of_line[order], (line_to - line_from)[order]
            new = np.ones(len(line), bool)
            new[1:] = (line[1:] != line[:-1]) | (of_line[1:] != of_line[:-1])
            at = np.flatnonzero(new)
            size = totals(size, at, np.append(at[1:], len(line))) if len(at) else size
            per_text = np.searchsorted(of_line[at], np.arange(n + 1, dtype=np.uint64))
            keys = span_hashes(data.astype(np.uint64) + np.uint64(1), texts.starts, texts.ends)
            part = batch.slice(row, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), pa.array(keys.view(np.int64)), *(pa.array(counts[name], pa.int64()) for name in _COUNTS), lists(line[at].view(np.int64), per_text, pa.int64()), lists(size, per_text, pa.int64())],
                ["doc_id", "host", "text_key", *_COUNTS, "lines", "line_words"],
            )


def quality_verdicts(
    docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_share: float = 0.5,
    min_texts: int = 20, min_left: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text`` and ``host``) with its counts and verdicts.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of the words in repeated three-word windows.  ``kept``:
    not so, and at least ``min_left`` of the words stay when the lines go that
    over ``min_texts`` different texts of the host hold.  Exact copies count as one text, so a copied document
    is no boilerplate.  Null texts have no words; null hosts form one host.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit("")).alias("host"), F.col("text").cast("string"))
    rows = rows.mapInArrow(_measure, _SCHEMA).checkpoint()
    held = (
        rows.select("host", "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
        .select("host", "text_key", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
        .distinct()
    )
    common = held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_texts).select("host", "line")
    removed = held.join(common, ["host", "line"]).groupBy("host", "text_key").agg(F.sum("words").alias("n_boilerplate_words"))
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeat_share)
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        rows.drop("lines", "line_words").join(removed, ["host", "text_key"], "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .select("doc_id", *_COUNTS, base.alias("base_failed"), (~base & (left >= F.col("n_words") * min_left)).alias("kept"), "n_boilerplate_words")
    )
