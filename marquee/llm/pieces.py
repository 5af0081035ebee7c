"""SentencePiece encoding and decoding.

The vocabulary's pieces form an Aho-Corasick automaton.  One pass over a text
follows the automaton; at each position the pieces that end there, from the
longest on, relax the best score of the way up to it.  The best way back gives
the piece ids.  Scores are the vocabulary's log-probabilities; where it has merge
ranks instead, as BPE vocabularies do, Zipf's law turns them into such.  Characters that no piece covers become byte pieces, so decoding
returns every text exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import lists

#: Score of a character without a piece, under the lowest score of any piece.
UNKNOWN_PENALTY = 10.0
#: Different words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000
_MARK = "▁"  # stands for a space in a vocabulary


class Pieces:
    """A vocabulary with scores, from the bytes of a SentencePiece model file with byte pieces."""

    def __init__(self, model: bytes) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton = ahocorasick.Automaton()
        self.bytes: dict[int, int] = {}
        self.surface: list[bytes] = []
        self.single: set[str] = set()
        lowest, crosses = 0.0, False
        scores = [vocabulary.get_score(i) for i in range(vocabulary.get_piece_size())]
        if all(score <= 0 and score == int(score) for score in scores):
            scores = [-math.log1p(-score) for score in scores]
        for i, score in enumerate(scores):
            piece = vocabulary.id_to_piece(i)
            self.surface.append(b"")
            if vocabulary.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                # A space in the text matches the mark; a mark in the text matches no piece and stays itself.
                piece = piece.replace(_MARK, " ")
                self.automaton.add_word(piece, (len(piece), score, i))
                self.surface[i] = piece.encode()
                self.single.update(piece if len(piece) == 1 else "")
                lowest = min(lowest, score)
                crosses |= re.search("[^ ] ", piece) is not None
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no byte pieces, so texts can't be restored")
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY
        # Where no piece holds a space after another character, ways part before each run of spaces.
        self.units = re.compile(".+" if crosses else " *[^ ]+| +", re.DOTALL)
        self.known: dict[str, tuple[int, ...]] = {}

    def best_way(self, text: str) -> tuple[int, ...]:
        """The ids of the way with the highest sum of scores; of equal ones, that with the longer last piece."""
        score, length, piece = [-math.inf] * (len(text) + 1), [1] * (len(text) + 1), [-1] * (len(text) + 1)
        score[0] = 0.0
        done, gaps = 0, not self.single.issuperset(text)
        for last, (size, own, i) in self.automaton.iter(text):
            if gaps and done < last:
                self._pass_unknown(text, score, length, piece, done, last)
                done = last
            end = last + 1
            total = score[end - size] + own
            if total > score[end]:
                score[end], length[end], piece[end] = total, size, i
        if gaps:
            self._pass_unknown(text, score, length, piece, done, len(text))
        out, end = [], len(text)
        while end:
            start = end - length[end]
            if piece[end] >= 0:
                out.append(piece[end])
            else:
                out.extend(self.bytes[b] for b in reversed(text[start:end].encode("utf-8", "surrogatepass")))
            end = start
        return tuple(reversed(out))

    def _pass_unknown(self, text: str, score: list[float], length: list[int], piece: list[int], done: int, to: int) -> None:
        """Let characters that are no piece be passed alone, at the ends after ``done`` up to ``to``."""
        for end in range(done + 1, to + 1):
            if text[end - 1] not in self.single and score[end - 1] + self.unknown > score[end]:
                score[end], length[end], piece[end] = score[end - 1] + self.unknown, 1, -1

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text, which gets a space in front; an empty text has none."""
        if not text:
            return []
        known, out = self.known, []
        for unit in self.units.findall(" " + text):
            ids = known.get(unit)
            if ids is None:
                ids = self.best_way(unit)
                if len(unit) <= 64:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[unit] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` made the ids from."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_pieces`` and ``pieces`` (ids) of every row; null and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                found = [np.array(pieces.encode(text.as_py() or ""), np.int32) for text in part.column("text")]
                sizes = [len(x) for x in found]
                ids = lists(np.concatenate(found), np.cumsum([0, *sizes]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), ids], ["doc_id", "n_pieces", "pieces"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_pieces long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of every row with ``pieces``; null pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            texts = [pieces.decode(ids.values.to_pylist()) if ids.is_valid else "" for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
