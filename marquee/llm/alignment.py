"""Alignment of two tokenizers over the same texts.

A byte-level BPE encoder and a SentencePiece model cut the same bytes at different
places.  Both lists of token ends increase, so places where both end are found in one
walk.  Where tokens match one to one, the ends are equal at a fixed distance of the
two indices: runs of such tokens are jumped over by comparing stretches of doubling
length.  Elsewhere the list that lags behind steps on until both end together again,
which gives the distance for the next run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import PATTERN
from marquee.llm.text import lists

#: Tokens of a run that are compared one by one before whole stretches are.
SHORT_RUN = 4


def byte_level_tokens(file: bytes) -> dict[bytes, int]:
    """The tokens of a byte-level BPE vocabulary in JSON, as bytes, with their ids.

    Such files write each byte as a printable character: most of Latin-1 as itself,
    the other bytes in their order from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [i for i in range(256) if i not in plain]
    of = {chr(i): i for i in plain} | {chr(256 + at): i for at, i in enumerate(other)}
    model = json.loads(file)["model"]
    merges = [model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in model["merges"]]
    if merges != sorted(merges):
        raise ValueError("the ids of the vocabulary are not in the order of its merges")
    return {bytes(map(of.__getitem__, token)): i for token, i in model["vocab"].items()}


def shared_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Indices in ``a`` and in ``b`` of the ends that both have; both increase and have the same last end."""
    starts, shifts, sizes = [], [], []
    i = j = 0
    while i < len(a):
        start, shift = i, j - i
        short = min(start + SHORT_RUN, len(a))
        while i < short and a[i] == b[i + shift]:
            i += 1
        step = SHORT_RUN if i == start + SHORT_RUN else 0
        while step and i < len(a):
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
                step *= 2
            else:
                step //= 2
        i = min(i, len(a))
        if i > start:
            starts.append(start)
            shifts.append(shift)
            sizes.append(i - start)
        j = i + shift
        while i < len(a) and (end := a[i]) != (other := b[j]):
            if end < other:
                i += 1
            else:
                j += 1
    firsts = np.repeat(np.array(starts, np.int64) - np.cumsum([0, *sizes[:-1]])[: len(sizes)], sizes)
    left = firsts + np.arange(len(firsts))
    return left, left + np.repeat(np.array(shifts, np.int64), sizes)


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()


class Aligner:
    """Both tokenizers, from the contents of a byte-level BPE file in JSON and of a SentencePiece model."""

    def __init__(self, bpe: bytes, pieces: bytes) -> None:
        tokens = byte_level_tokens(bpe)
        self.bpe = tiktoken.Encoding("aligned", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.surface = [_piece_bytes(self.pieces, i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = list(map(len, tokens))
        self.b_sizes = np.array(list(map(len, self.surface)))
        # Each id followed by each sign that can stand behind it: more of A, end of A, more of B, end of the group.
        numbers = [str(i).encode() for i in range(max(len(self.a_sizes), len(self.b_sizes)))]
        self.signed = [number + sign for sign in (b",", b"|", b",", b";") for number in numbers]
        self.kinds = len(numbers)

    def align(self, text: str, b: list[int]) -> tuple[int, int, bytes, np.ndarray]:
        """Tokens of each kind, groups as text, and links, for a text with the SentencePiece ids ``b``."""
        data = b" " + text.encode()
        if not text or b"".join(map(self.surface.__getitem__, b)) != data:
            return 0, 0, b"", np.zeros(0, np.int64)
        a = np.array(self.bpe.encode_ordinary(" " + text), np.int64)
        b = np.array(b, np.int64)
        a_last, b_last = shared_ends(np.cumsum(self.a_sizes[a]).tolist(), np.cumsum(self.b_sizes[b]).tolist())
        # Behind the tokens of each group stand those of the other kind, so places shift by their number.
        signs, places = [], []
        for ids, last, before, kind in ((a, a_last, np.append(0, b_last + 1), 0), (b, b_last, a_last + 1, 2)):
            closes = np.zeros(len(ids), np.int64)
            closes[last] = 1
            group = np.cumsum(closes) - closes
            signs.append(ids + self.kinds * (kind + closes))
            places.append(np.arange(len(ids)) + before[group])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.concatenate(places)] = np.concatenate(signs)
        groups = b"".join(map(self.signed.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), groups, a[a_last] << 32 | b[b_last]


@lru_cache(maxsize=1)
def _aligner(bpe: bytes, pieces: bytes) -> Aligner:
    return Aligner(bpe, pieces)


def align(docs: DataFrame, bpe: bytes, pieces: bytes) -> DataFrame:
    """The tokens of both tokenizers for every row, in groups that cover the same bytes.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, the numbers of tokens; ``groups``, the
    ids as text, such as ``a1,a2|b1;a3|b2,b3``; ``links``, for each group the two
    tokens that end together, as the first id times 2**32 plus the second.
    Both encode the text behind a space, without special tokens.  Null and empty
    texts have no tokens, nor have texts that the pieces don't render exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(bpe, pieces)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                n_a, n_b, groups, links = zip(*map(aligner.align, texts, aligner.pieces.encode(texts, num_threads=1)))
                columns = [part.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, lists(np.concatenate(links), np.cumsum([0, *map(len, links)]), pa.int64())], ["doc_id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, ``n`` and ``best``: how many links of all rows join a token pair, and whether no pair with the same second id has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    most = counts.groupBy(F.col("link").bitwiseAND(0xFFFFFFFF).alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("link").bitwiseAND(0xFFFFFFFF) == F.col("second")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def link_support(links: Column, counts: DataFrame) -> Column:
    """``n_best`` and ``count_sum`` of each row's links, by the table of ``link_counts``.

    Tasks get that table whole.  Its size has a bound that no corpus changes: of two
    tokens that end together, one is the end of the other, so there are fewer pairs
    than bytes in both vocabularies.
    """
    table = counts.toArrow()
    known, n, best = (table.column(name).to_numpy() for name in ("link", "n", "best"))
    order = np.argsort(known)
    known, n, best = known[order], n[order], best[order].astype(np.int64)

    @F.arrow_udf("n_best long, count_sum long")
    def support(rows: pa.Array) -> pa.Array:
        place = np.searchsorted(known, rows.flatten().to_numpy())
        bounds = np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy()))
        sums = [np.append(0, np.cumsum(values[place]))[bounds] for values in (best, n)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s), pa.int64()) for s in sums], ["n_best", "count_sum"])

    return support(links)
