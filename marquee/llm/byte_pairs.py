"""Byte-level BPE encoding and decoding, with the ids of ``tiktoken``.

A split pattern cuts a text into pieces, which are encoded on their own.  The bytes
of a piece, read as Latin-1 characters, run through an Aho-Corasick automaton that
gives the longest token from each place on.  It is taken if it may follow the token
before it, else the next shorter one; where none may, the last token is given back
for a shorter one.  Merging yields two tokens side by side exactly if it yields them
from their own bytes alone, so that test depends on the pair only and is remembered.
Each place is reached once, so the time grows with the length of the piece.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.text import lists


def split_pattern(letter: str, number: str, other: str) -> str:
    """How texts are split before encoding, for patterns of one character of each kind."""
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"


PATTERN = split_pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
#: Letters and numbers below U+0250.
LATIN_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
LATIN_NUMBERS = "0-9²³¹¼-¾"
#: Short pieces, and pairs of tokens, that a task remembers before it starts anew.
REMEMBERED = 500_000


def read_ranks(file: bytes) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Ranges of letters and numbers that ``regex`` knows and the older Unicode tables of ``tiktoken`` don't."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    found: list[int] = []
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
        found += map(ord, set(regex.findall(kind, every)) - set(known.decode(known.encode_ordinary(every))))
    codes = np.array(sorted(found), np.int64)
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(codes) else []
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


class _Remembered(dict):
    """Results of a function by argument, short ones only; starts anew when it is full."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """An encoder for ``ranks``, the ids of tokens in the order of their merges.

    ``plain`` holds ranges of characters that count neither as letters nor as numbers.
    """

    def __init__(self, ranks: dict[bytes, int], plain: str = "") -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: For each token that merging yields: the parts at its start, or end, with the rank that takes each up.
        self.starts: dict[bytes, tuple] = {}
        self.ends: dict[bytes, tuple] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            cuts = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in self.ends and token[i:] in self.ends]
            last = next((cut for cut in cuts if self.stay_apart(*cut, rank)), None)
            if last or len(token) == 1:
                self.starts[token] = ((last[0], rank), *self.starts[last[0]]) if last else ()
                self.ends[token] = ((last[1], rank), *self.ends[last[1]]) if last else ()
                self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ends))
        #: The next shorter token that a token starts with.
        own = {token: token for token in self.ends}
        self.shorter = {token: next((own[token[:i]] for i in range(len(token) - 1, 0, -1) if token[:i] in self.ends), b"") for token in self.ends}
        # Texts of Latin letters only take a pattern with plain ranges, which is faster.
        latin = split_pattern(f"[{LATIN_LETTERS}]", f"[{LATIN_NUMBERS}]", rf"[^\s{LATIN_LETTERS}{LATIN_NUMBERS}]")
        self.split_latin = re.compile(latin).findall
        self.beyond_latin = re.compile("[\x1c-\x1f\u0250-\u200f\u2028-\U0010ffff]").search
        every = split_pattern(rf"[\p{{L}}--[{plain}]]", rf"[\p{{N}}--[{plain}]]", rf"[^\s[\p{{L}}\p{{N}}--[{plain}]]]") if plain else PATTERN
        self.split = regex.compile(every, regex.V1).findall
        self.fits = _Remembered(lambda pair: self.stay_apart(*pair, math.inf))
        self.pieces = _Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())

    def stay_apart(self, a: bytes, b: bytes, until: float) -> bool:
        """Whether merges below the rank ``until`` make the tokens ``a`` and ``b`` of their joined bytes.

        They do unless some part at the end of ``a`` would merge with one at the
        start of ``b`` before either is taken up; of equal ranks the leftmost comes first.
        """
        for left, left_until in ((a, until), *self.ends[a]):
            for right, right_until in ((b, until), *self.starts[b]):
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, fits, shorter = data.decode("latin-1"), self.fits, self.shorter
        way = [token for _, token in self.automaton.iter_long(text)]
        if not all(map(fits.__getitem__, zip(way, way[1:]))):
            way, at, token = [way[0]], len(way[0]), way[1]
            while True:
                while token and way and not fits[way[-1], token]:
                    token = shorter[token]
                if token:
                    way.append(token)
                    at += len(token)
                    if at == len(data):
                        break
                    token = next(self.automaton.iter_long(text[at : at + self.longest]))[1]
                else:
                    at -= len(way[-1])
                    token = shorter[way.pop()]
        return [self.ranks[token] for token in way]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        split = self.split if self.beyond_latin(text) else self.split_latin
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, split(text))), "<u4")

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_rows(self, rows: pa.Array) -> pa.Array:
        """The bytes that the ids of each row stand for."""
        # NumPy makes Python numbers of many ids far faster than Arrow does.
        return pa.array([self.decode(row.values.to_numpy().tolist()) if row.is_valid else b"" for row in rows], pa.binary())


@lru_cache(maxsize=2)
def _byte_pairs(ranks: bytes, plain: str) -> BytePairs:
    return BytePairs(read_ranks(ranks), plain)


def token_ids(text: Column, ranks: bytes) -> Column:
    """The ids of each text, as ``array<int>``; null and empty texts have none.

    ``ranks`` is the content of a ``.tiktoken`` file.  Strings of special tokens are plain text.
    """
    plain = newer_characters()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _byte_pairs(ranks, plain)
        found = [encoder.encode(text.as_py() or "") for text in texts]
        return lists(np.concatenate(found).view(np.int32), np.cumsum([0, *map(len, found)]), pa.int32())

    return encode(text.cast("string"))


def token_bytes(ids: Column, ranks: bytes) -> Column:
    """The bytes that each row's ids stand for, which for the ids of a text are its UTF-8; null gives none."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return _byte_pairs(ranks, "").decode_rows(rows)

    return decode(ids)


@F.arrow_udf(StringType())
def ids_sha256(rows: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in rows], pa.string())
