"""Removal of long byte strings that occur more than once, by hash-compared suffix sort.

Every string of the given length holds an anchor: the place whose next hundred or
so bytes have the least hash of all in it.  Equal strings hold equal anchors, so
only anchors that occur twice need a look.  The bytes around these are brought
together by anchor and their suffixes sorted.  Two suffixes are compared through
prefix polynomial hashes: binary search finds how far they agree, in a logarithmic
number of steps, and a merge sort orders them.  From one start to the one before
it, the order changes by a stable sort on one more byte.  Neighbours that agree
over the whole length are repeats, once their bytes have been compared as well.
Anchors with more contexts than one sort should hold, such as those of a passage
that a large part of all texts has, have the strings around them counted by digest
instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.jaccard import bitmap, in_bitmap
from marquee.llm.storage import saved
from marquee.llm.text import Texts, byte_codes, prefix_sums, slices, span_from_sums

#: Bytes of context that a task sorts at once, unless one anchor has more.
SORT_BYTES = 4 << 20
#: Contexts that an anchor may have to be sorted in one task.
MOST_CONTEXTS = 8192


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors, and the texts' prefix sums.

    Of the half-length grams that start in the first half of a string of ``length``
    bytes, the anchor is the one with the least hash, of equal ones the first.
    """
    gram = length // 2
    sums = prefix_sums(byte_codes(texts.data))
    counts = np.maximum(texts.ends - texts.starts - length + 1, 0)
    strings = np.repeat(texts.starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    if not len(strings):
        return strings, np.zeros(0, np.uint64), sums
    at = np.arange(len(texts.data) - gram + 1)
    grams = span_from_sums(sums, at, at + gram)
    # The hash's upper half, then the place: the least of a window also tells where it is.
    least, wide = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), 1
    while wide < length - gram + 1:
        step = min(wide, length - gram + 1 - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    places = np.unique(least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, grams[places], sums


def _anchor_rows(length: int):
    """For each text and anchor hash: the text's hash, and whether the text has the anchor twice."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                places, hashes, _ = anchors(texts, length)
                own = np.searchsorted(texts.starts, places, "right") - 1
                order = np.lexsort((hashes, own))
                own, hashes = own[order], hashes[order]
                same = np.zeros(len(own) + 1, bool)
                same[1:-1] = (own[1:] == own[:-1]) & (hashes[1:] == hashes[:-1])
                first = ~same[:-1]
                keys = batch.column("text_key").to_numpy()[row:][own[first]]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(keys), pa.array(same[1:][first])], ["anchor", "text_key", "twice"])

    return find


def _contexts(length: int):
    """The bytes around each repeated anchor of a text.  Where a text has the same
    bytes twice they are repeats for sure: only the first go on, the others are told
    as such (no ``bytes``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                places, hashes, sums = anchors(texts, length)
                own = np.searchsorted(texts.starts, places, "right") - 1
                wanted = [np.isin(hashes[a:b].view(np.int64), batch.column("anchors")[row + i].values.to_numpy()) for i, (a, b) in enumerate(zip(*(np.searchsorted(own, np.arange(len(texts.starts)), side) for side in ("left", "right"))))]
                wanted = np.concatenate([np.zeros(0, bool), *wanted])
                places, hashes, own = places[wanted], hashes[wanted], own[wanted]
                start, end = np.maximum(places - length // 2, texts.starts[own]), np.minimum(places + length, texts.ends[own])
                keys = span_from_sums(sums, start, end)
                order = np.lexsort((places, keys, own))
                keys, of = keys[order], own[order]
                same = np.zeros(len(order) + 1, bool)
                same[1:-1] = (keys[1:] == keys[:-1]) & (of[1:] == of[:-1])
                again, more = np.empty(len(order), bool), np.empty(len(order), bool)
                again[order], more[order] = same[:-1], same[:-1] | same[1:]
                raw = texts.data.tobytes()
                names = batch.column("text_key").to_numpy()[row:][own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(names), pa.array(start - texts.starts[own]), pa.array(end - texts.starts[own]), pa.array(places - start), pa.array(more),
                     pa.array([None if gone else raw[a:b] for gone, a, b in zip(again, start, end)], pa.binary())],
                    ["anchor", "text_key", "start", "end", "before", "known", "bytes"],
                )

    return cut


class Suffixes:
    """Suffixes of contexts, compared through prefix hashes of their bytes."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, most: int) -> None:
        self.data, self.ends, self.most = np.append(data, np.zeros(8, np.uint8)), ends, most
        self.sums = prefix_sums(byte_codes(data))
        self.eights = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from ``a`` and ``b`` on are equal, up to ``most``: by binary search over hashes."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high + 1) // 2, low)
            equal = span_from_sums(self.sums, a, a + middle) == span_from_sums(self.sums, b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def less(self, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before suffix ``b``; equal ones by number."""
        p, q = starts[a], starts[b]
        sizes = np.minimum(self.ends[a] - p, self.most), np.minimum(self.ends[b] - q, self.most)
        same = self.common(p, q, np.minimum(*sizes))
        ended = same == np.minimum(*sizes)
        x, y = self.data[p + same], self.data[q + same]
        return np.where(ended, np.where(sizes[0] == sizes[1], a < b, sizes[0] < sizes[1]), x < y)

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes within each group (consecutive rows), by merge sort of all groups at once."""
        n = len(starts)
        order, first = np.arange(n), np.searchsorted(groups, groups)
        place, size = np.arange(n) - first, np.searchsorted(groups, groups, "right") - first
        width = 1
        while width < size.max(initial=0):
            block = place // (2 * width) * 2 * width
            is_left = place - block < width
            other = block + np.where(is_left, width, 0)  # the half that a row is merged with
            low, high = np.zeros(n, np.int64), np.clip(size - other, 0, width)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self.less(starts, order[first[open_] + other[open_] + middle], order[open_])
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
            place_new = block + (place - block) % width + low
            merged = np.empty(n, np.int64)
            merged[first + place_new] = order
            order = merged
            width *= 2
        return order

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` bytes from ``a`` and ``b`` on are equal: by hash, then byte for byte."""
        same = span_from_sums(self.sums, a, a + length) == span_from_sums(self.sums, b, b + length)
        a, b = a[same], b[same]
        checked = np.ones(len(a), bool)
        for at in [*range(0, length - 7, 8), length - 8]:
            checked &= self.eights[a + at] == self.eights[b + at]
        same[same] = checked
        return same


def repeated_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """For each context and each start from its anchor backwards: whether the string from there is in another context of its group.

    ``groups`` ascends; a context's anchor lies ``before`` bytes after its start.
    """
    suffixes = Suffixes(data, ends, length)
    found = np.zeros((len(starts), length - length // 2 + 1), bool)
    at = starts + before
    order = suffixes.sort(at, groups)
    for back in range(found.shape[1]):
        if back:  # sorted by what follows, so a stable sort on the byte in front is enough
            order = order[before[order] >= back]
            order = order[np.argsort(groups[order] * 256 + data[at[order] - back], kind="stable")]
        a, b = order[:-1], order[1:]
        pairs = (groups[a] == groups[b]) & (at[a] - back + length <= ends[a]) & (at[b] - back + length <= ends[b])
        a, b = a[pairs], b[pairs]
        same = suffixes.equal(at[a] - back, at[b] - back, length)
        found[a[same], back] = found[b[same], back] = True
    return found


def _search(length: int):
    """Spans of repeated strings, from contexts that come sorted by anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= SORT_BYTES:
                rows = pa.Table.from_batches(held)
                last = np.searchsorted(rows.column("anchor").to_numpy(), rows.column("anchor")[-1].as_py())
                if last:
                    yield spans(rows.slice(0, last))
                    held = rows.slice(last).combine_chunks().to_batches()
                    size = sum(x.column("bytes").nbytes for x in held)
        if held:
            yield spans(pa.Table.from_batches(held))

    def spans(rows: pa.Table) -> pa.RecordBatch:
        anchor, before, start, key = (rows.column(c).to_numpy() for c in ("anchor", "before", "start", "text_key"))
        _, groups, counts = np.unique(anchor, return_inverse=True, return_counts=True)
        several = counts[groups] > 1
        rows, groups, before, start, key = rows.filter(pa.array(several)), groups[several], before[several], start[several], key[several]
        bytes_ = rows.column("bytes").cast(pa.large_binary()).combine_chunks()
        if not len(groups):
            return pa.RecordBatch.from_pydict({"text_key": pa.array([], pa.int64()), "start": pa.array([], pa.int64()), "end": pa.array([], pa.int64())})
        _, offsets, data = bytes_.buffers()
        offsets = np.frombuffer(offsets, np.int64)[bytes_.offset : bytes_.offset + len(bytes_) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        found = repeated_strings(data, offsets[:-1], offsets[1:], before, groups, length)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edges == 1)
        _, far = np.nonzero(edges == -1)
        place = start[row] + before[row]
        return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(place - far + 1), pa.array(place - near + length)], ["text_key", "start", "end"])

    return search


def _counted(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings, from contexts of any number for one anchor."""
    starts = F.when(F.octet_length("bytes") >= length, F.sequence(F.lit(0), F.octet_length("bytes") - length))
    strings = contexts.select("anchor", "text_key", "start", "before", "bytes", F.explode(starts).alias("at")).select(
        "anchor", (F.col("before") - F.col("at")).alias("back"), F.md5(F.substring("bytes", F.col("at") + 1, F.lit(length))).alias("digest"), "text_key", (F.col("start") + F.col("at")).alias("start")
    )
    # With its anchor and the way back from it, each string of a text comes once.
    key = ["anchor", "back", "digest"]
    again = strings.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)
    return strings.join(again, key).select("text_key", "start", (F.col("start") + length).alias("end"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, at, left, removed, runs = text.as_py().encode(), 0, hashlib.sha256(), 0, 0
            starts, ends = (spans.values.field(i).to_numpy() for i in (0, 1))
            end = -1
            for a, b in zip(starts.tolist(), ends.tolist()):
                if a > end:
                    left.update(text[at:a])
                    runs += 1
                    removed -= a
                    if end >= 0:
                        removed += end
                    end = at = b
                elif b > end:
                    end = at = b
            left.update(text[at:])
            out.append((removed + max(end, 0), runs, left.hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), *(pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string())))], ["text_key", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, length: int = 200, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for every row of ``docs``.

    Each byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same text or another; the input as it is decides.  Null texts
    are empty.  ``docs`` is read several times and must give its rows in the same
    partitions each time, as a table does.  No task sorts more than ``most_contexts``
    places of one anchor; the result does not depend on it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("id"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    rows = saved(docs.select("doc_id", "id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")))
    # Equal texts are repeats as a whole; one of them stands for all in the search.
    texts = saved(rows.where(F.col("n_bytes") >= length).groupBy("sha", "text_key").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    once = docs.select("text_key", "text", "id").where(F.octet_length("text") >= length)

    found = once.select("text_key", "text").mapInArrow(_anchor_rows(length), "anchor long, text_key long, twice boolean")
    again = found.groupBy("anchor").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.max("twice").alias("twice")).where("twice or low < high").select("anchor")
    wanted = saved(found.select("anchor", "text_key").join(again, "anchor").distinct().groupBy("text_key").agg(F.collect_list("anchor").alias("anchors")))

    def chosen(keys: DataFrame) -> DataFrame:
        """One row for each text of ``keys``; a bitmap keeps most other texts out of the shuffle."""
        bits = bitmap(keys, "text_key")
        some = F.pandas_udf(lambda key: pd.Series(in_bitmap(bits, key.to_numpy())), "boolean")
        return once.where(some("text_key")).join(texts.select("id"), "id", "left_semi").join(keys, "text_key")

    contexts = chosen(wanted).select("text_key", "text", "anchors").mapInArrow(_contexts(length), "anchor long, text_key long, start long, end long, before long, known boolean, bytes binary")
    contexts = saved(contexts)
    open_ = contexts.where("bytes is not null").select("anchor", "text_key", "start", "before", "bytes")
    many = F.broadcast(saved(open_.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > most_contexts).select("anchor")))
    spans = open_.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(length), "text_key long, start long, end long")
    known = contexts.where(F.col("known") & (F.col("end") - F.col("start") >= length)).select("text_key", "start", "end")
    spans = saved(spans.union(_counted(open_.join(many, "anchor", "left_semi"), length)).union(known).groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    removed = chosen(spans).select("text_key", "text", "spans").mapInArrow(_remove, "text_key long, n_removed long, n_spans long, kept_sha256 string")

    copied = F.coalesce(F.col("copies") > 1, F.lit(False))
    rows = rows.join(texts.where("copies > 1").select("sha", "copies"), "sha", "left").join(removed, "text_key", "left")
    return rows.select(
        "doc_id", "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
    )
