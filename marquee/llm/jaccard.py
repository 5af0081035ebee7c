"""Similarity join of documents on word shingles, by token-combination prefixes.

Shingles are ordered, rare ones first.  Two sets of a given similarity miss at most
a known number of each other's shingles, so a prefix that is longer than this by one
must share a shingle.  Most sets have enough rare shingles for it, so passages that
many texts share make no candidates.  Where frequent shingles get into a prefix they
are weak keys: they are dealt into small classes, the prefix is extended by one for
each class, and pairs of shingles within a class become the keys.  Rare shingles stay
keys on their own.  Each extra shingle that a class adds to the prefix costs one more
difference to destroy, so no similar pair is lost.

Sets that share keys by chance are told apart by parity bits: each shingle flips
one bit, so two sets differ in at least as many shingles as in bits.

Every set that shares a key is first compared with two sets of that key only.
Links found so far join sets to groups, and just the keys that still hold more
than one group give further pairs.  Large groups of near copies thus cost a few
comparisons a member, not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.storage import saved
from marquee.llm.text import distinct, lists, mix, slices, span_hashes, window_hashes

#: Bits of a bitmap that tasks look hashes up in: 2 MB, and 8 MB for frequent shingles, at any size of the data.
BITMAP_BITS = 1 << 24
FREQUENT_BITS = 1 << 26
#: Numbers of 64 parity bits that each set has in joins.
SKETCH = 16
#: Rows whose shingles a task holds at once.
ROWS = 512
#: Shingles that a task counts at once, unless one text has more.
COUNTED = 1 << 19
_PAGE = 32768  # bits in a row of Spark's bitmap functions


def bitmap(values: DataFrame, column: str, size: int = BITMAP_BITS) -> np.ndarray:
    """``size`` bits, one byte each eight, at the places of all 64-bit values; others may share their places."""
    place = F.pmod(F.col(column), F.lit(size)) + 1
    pages = values.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    out = np.zeros((size // _PAGE, _PAGE // 8), np.uint8)
    for row in pages.toLocalIterator():
        out[row.page - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted different shingle hashes of each text."""
    for _, texts in slices(column):
        starts, ends, first = texts.words()
        words = texts.word_hashes(starts, ends)
        all_ = window_hashes(words, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield distinct(all_[a : b - width + 1])
            else:
                yield span_hashes(words[a:b], np.array([0]), np.array([b - a])) if b > a else all_[:0]


def _allowed(n: int, percent: int) -> int:
    """How many of ``n`` shingles a similar set may lack."""
    return n - -(-percent * n // 100)


def _classes(size_class: int, percent: int) -> int:
    """Classes of frequent shingles for sets of ``2 ** size_class`` shingles or more."""
    return max(1, _allowed(1 << size_class, percent) // 4)


def _size_classes(n: int, percent: int) -> set[int]:
    """The size class of a set and of the largest set similar to it."""
    return {n.bit_length() - 1, (100 * n // percent).bit_length() - 1}


def parity_bits(found: np.ndarray) -> np.ndarray:
    """Bits that the shingles of a set flip, packed; about one bit for each shingle or two."""
    size = 1 << max(6, len(found).bit_length() - 1)
    flips = np.bincount((found >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size)
    return np.packbits(flips & 1)


def sketch(found: np.ndarray) -> np.ndarray:
    """``SKETCH`` numbers whose bits the shingles of a set flip."""
    flips = np.bincount((found >> np.uint64(20)).astype(np.int64) & (64 * SKETCH - 1), minlength=64 * SKETCH)
    return np.packbits(flips & 1).view(np.int64)


def fewest_differences(a: np.ndarray, b: np.ndarray) -> int:
    """A lower bound of the shingles that only one of two sets has, from their parity bits."""
    if len(a) < len(b):
        a, b = b, a
    while len(a) > len(b):
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that their shingles take little memory."""
    for batch in batches:
        for row in range(0, len(batch), ROWS):
            yield batch.slice(row, ROWS)


def _measure(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sets = list(shingle_sets(batch.column("text"), width))
        columns = [pa.array([len(found) for found in sets], pa.int64()), pa.array(_names(sets)), pa.array([parity_bits(found).tobytes() for found in sets], pa.binary())]
        columns.append(lists(np.concatenate(list(map(sketch, sets))), SKETCH * np.arange(len(sets) + 1), pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *columns], ["doc_id", "text_key", "n", "set_key", "parity", "sketch"])


def _short(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(32)


def _dealt(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles with the number of sets that hold them, in packed rows by their last bits; about ``COUNTED`` are counted at once."""
    held, total = [], 0
    for part in _parts(batches):
        sets = list(shingle_sets(part.column("text"), width))
        for i in np.unique(_names(sets), return_index=True)[1]:
            held.append(sets[i])
            total += len(sets[i])
            if total >= COUNTED:
                yield _packed(held, buckets)
                held, total = [], 0
    yield _packed(held, buckets)


def _packed(held: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
    bucket = (shingles & np.uint64(buckets - 1)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, shingles, counts = bucket[order], shingles[order], counts[order].astype(np.uint32)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(bucket))
    # 32 bits more tell shingles apart; if two seem one, that costs work, not results.
    packed = [pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for values in (_short(shingles).astype(np.uint32), counts)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *packed], ["bucket", "shingles", "held"])


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The shingles that ``least`` sets hold, from packed rows in the order of their buckets."""
    rows = ((b, s, h) for batch in batches for b, s, h in zip(*(batch.column(i).to_pylist() for i in range(3))))
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, shingles, counts = zip(*group)
        found, place = np.unique(np.frombuffer(b"".join(shingles), np.uint32), return_inverse=True)
        held = np.bincount(place, np.frombuffer(b"".join(counts), np.uint32)).astype(np.int64)
        chosen = held >= least
        yield pa.RecordBatch.from_arrays([pa.array(found[chosen].astype(np.int64)), pa.array(held[chosen])], ["shingle", "held"])


def frequent_shingles(docs: DataFrame, width: int, least: int) -> DataFrame:
    """``shingle``, shortened, and ``held`` of those that ``least`` sets hold or more, counted over all rows."""
    # A task has one bucket at a time, which is smaller than what a task reads of the texts.
    buckets = 1 << max(6, (4 * docs.rdd.getNumPartitions()).bit_length())
    dealt = docs.select("text").mapInArrow(partial(_dealt, width=width, buckets=buckets), "bucket int, shingles binary, held binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(_frequent, least=least), "shingle long, held long")


def _names(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash for each set, that stands for the whole of it."""
    return mix(np.array([found.sum() + np.uint64(len(found)) for found in sets], np.uint64)).view(np.int64)


def prefix_keys(found: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of a set of shingles, of which some are frequent."""
    n = len(found)
    allowed = _allowed(n, percent)
    ordered = found[~frequent]
    rare = len(ordered)
    if rare > allowed:
        return ordered[: allowed + 1]
    ordered = np.concatenate([ordered, found[frequent]])
    out = []
    for size_class in _size_classes(n, percent):
        classes = np.uint64(_classes(size_class, percent))
        prefix = ordered[: allowed + 1 + int(classes)]
        dealt = (prefix[rare:] >> np.uint64(24)) % classes
        cost = np.ones(len(prefix), np.int64)
        cost[rare + np.unique(dealt, return_index=True)[1]] = 0  # the first of each class
        end = int(np.searchsorted(np.cumsum(cost), allowed + 1)) + 1
        out.append(prefix[:rare])
        weak, dealt = prefix[rare:end], dealt[: max(end - rare, 0)]
        order = np.argsort(dealt, kind="stable")
        weak, dealt = weak[order], dealt[order]
        for gap in range(1, len(weak)):
            same = dealt[gap:] == dealt[:-gap]
            if not same.any():
                break
            out.append(mix(weak[:-gap][same] * np.uint64(31) + weak[gap:][same] + np.uint64(size_class)))
    return np.unique(np.concatenate(out))


def _keys(batches: Iterator[pa.RecordBatch], width: int, bits: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sets = [found for found in shingle_sets(batch.column("text"), width) if len(found)]
        keys = [prefix_keys(found, in_bitmap(bits, _short(found)), percent) for found in sets]
        ids = np.repeat(_names(sets), np.array([len(x) for x in keys], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)), pa.array(ids)], ["key", "id"])


def _sets_of(batches: Iterator[pa.RecordBatch], width: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole shingle sets of the texts whose hash is in the bitmap."""
    for batch in _parts(batches):
        chosen = batch.filter(pa.array(in_bitmap(bits, batch.column("text_key").to_numpy())))
        sets = list(shingle_sets(chosen.column("text"), width))
        bounds = np.cumsum([0, *(len(x) for x in sets)])
        yield pa.RecordBatch.from_arrays([pa.array(_names(sets)), lists(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64), bounds, pa.int64())], ["id", "shingles"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, m = (batch.column(c).to_numpy() for c in ("left_n", "right_n"))
        differ = [fewest_differences(np.frombuffer(a.as_buffer(), np.uint8), np.frombuffer(b.as_buffer(), np.uint8)) for a, b in zip(batch.column("left_parity"), batch.column("right_parity"))]
        both = (n + m - np.array(differ, np.int64)) // 2
        yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (n + m - both)))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, frequent_from: int = 10) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``; see ``grouped``."""
    return grouped(docs, width, percent, frequent_from).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest ``doc_id``, null first.

    Rows without shingles all stay.  ``docs`` must give its rows in the same
    partitions each time it is read, as a table does.
    """
    row = "_row_of_copies"
    found = grouped(docs, width, percent).select("id", "doc_id", "root")
    first = found.groupBy(F.coalesce("root", "id")).agg(F.min(F.struct("doc_id", "id")).alias("first")).select(F.col("first.id").alias(row))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(first, row, "left_semi").drop(row)


def grouped(docs: DataFrame, width: int = 5, percent: int = 80, frequent_from: int = 10) -> DataFrame:
    """The group of near copies of each row of ``docs``.

    Columns: ``id``, the row's number in ``docs``; ``doc_id``; ``n_shingles``;
    ``component_id``; ``root``, which names the group and is null without shingles.
    A text's set holds its different runs of ``width`` words, capitals A-Z as
    small letters; a shorter text's whole sequence is its one shingle.  Two texts
    link if they share ``percent`` per cent of their united sets.
    ``component_id`` is the smallest ``doc_id`` that links reach.  Null texts and
    texts without words have no shingles and link with nothing.
    ``frequent_from``: sets that make a shingle frequent; it moves work, not results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    measure = partial(_measure, width=width)
    rows = saved(docs.mapInArrow(measure, "doc_id long, text_key long, n long, set_key long, parity binary, sketch array<long>").withColumn("id", F.monotonically_increasing_id()))
    sets = saved(rows.where("n > 0").groupBy(F.col("set_key").alias("id")).agg(F.min("doc_id").alias("least"), F.first("n").alias("n"), F.first("parity").alias("parity"), F.first("sketch").alias("sketch"), F.min("text_key").alias("text_key")))

    # The bitmap takes the most frequent shingles, as many as it can tell apart.
    counts = saved(frequent_shingles(docs, width, frequent_from))
    step = F.floor(F.log2("held"))
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    fits, total = 64, 0
    for row in steps:
        total += row["count"]
        if total > FREQUENT_BITS // 8:
            break
        fits = row.step
    bits = bitmap(counts.where(step >= fits), "shingle", FREQUENT_BITS)
    keys = docs.select("text").mapInArrow(partial(_keys, width=width, bits=bits, percent=percent), "key long, id long")
    several = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    shared = saved(keys.join(several, "key").distinct())
    # A set that shares many keys with many others stands in the middle of its group: most of the group is similar to it.
    held = shared.groupBy("key").agg(F.count("*").alias("held"))
    central = shared.join(held, "key").groupBy("id").agg(F.sum("held").alias("met"))
    shared = shared.join(central, "id")
    hubs = shared.groupBy("key").agg(F.max_by("id", F.struct("met", "id")).alias("hub"), F.min_by("id", F.struct("met", "id")).alias("top"))
    shared = saved(shared.join(hubs, "key"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar: by sizes and parity bits, then by whole sets."""
        sides = [sets.select(F.col("id").alias(name), F.col("n").alias(f"{side}_n"), F.col("parity").alias(f"{side}_parity")) for name, side in (("a", "left"), ("b", "right"))]
        fits = F.least("left_n", "right_n") * 100 >= F.greatest("left_n", "right_n") * percent
        pairs = saved(pairs.join(sides[0], "a").join(sides[1], "b").where(fits).mapInArrow(partial(_possible, percent=percent), "a long, b long"))
        members = saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().join(sets.select("id", "text_key"), "id"))
        whole = docs.select("text", "text_key").mapInArrow(partial(_sets_of, width=width, bits=bitmap(members, "text_key")), "id long, shingles array<long>")
        whole = saved(whole.join(members, "id", "left_semi").dropDuplicates(["id"]))
        left, right = whole.toDF("a", "left_set"), whole.toDF("b", "right_set")
        both = F.size(F.array_intersect("left_set", "right_set"))
        united = F.size("left_set") + F.size("right_set") - both
        return saved(pairs.join(left, "a").join(right, "b").where(100 * both >= percent * united).select("a", "b"))

    # Each set with the first and the last of each key: two stars leave few groups apart.
    stars = shared.select("id", F.explode(F.array("hub", "top")).alias("hub")).where("id <> hub")
    pairs = stars.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = linked(pairs)
    # The stars compare all of a key with two sets; one key stands for all that the same sets have.
    held = [F.count("*").alias("held"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("hub").alias("hub"), F.min("top").alias("top")]
    telling = shared.groupBy("key").agg(*held).where("held > 2").groupBy("held", "ids", "hub", "top").agg(F.min("key").alias("key")).select("key")
    placed = shared.select("key", "id").join(telling, "key").join(connected(links).withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    open_ = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    # Only pairs whose parity bits leave them a chance come out of the join.
    bits = [f"bits_{i}" for i in range(SKETCH)]
    placed = saved(placed.join(open_, "key").join(sets.select("id", "n", *(F.col("sketch")[i].alias(name) for i, name in enumerate(bits))), "id"))
    other = placed.select("key", *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "root", *bits)))
    differ = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"{name}_2"))) for name in bits), F.lit(0))
    fits = (F.least("n", "n_2") * 100 >= F.greatest("n", "n_2") * percent) & (differ * (100 + percent) <= (F.col("n") + F.col("n_2")) * (100 - percent))
    more = placed.join(other, "key").where((F.col("root") < F.col("root_2")) & fits).select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct()
    links = links.union(linked(more.join(pairs, ["a", "b"], "left_anti")))

    found = sets.select("id", "least").join(connected(links).withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    least = found.groupBy("root").agg(F.min("least").alias("component_id"))
    found = found.join(least, "root").select(F.col("id").alias("set_key"), "component_id", "root")
    rows = rows.select("id", "doc_id", F.col("n").alias("n_shingles"), "set_key").join(found, "set_key", "left")
    return rows.select("id", "doc_id", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"))
