"""BPE ids, tokenizer alignment, collocations and near copies against plain versions, on small rows with odd ones."""

from __future__ import annotations

import os
import random
import re
import timeit
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from marquee.llm import alignment, byte_pairs, jaccard, phrases
from marquee.llm.queries import vocabulary

#: Made-up texts: empty, of spaces only, in other scripts, with strings of special tokens, and long words.
TEXTS = [None, "", "  \n ", "Hello world's 3rd  test…", "été déjà vu ½ x²", "日本語 текст ᾳ \x1f ՘", "<|endoftext|> <s> </s>", "a▁b", "ab" * 3000, "=" * 500 + " x", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, n int")


def test_byte_pairs_equal_the_library(docs):
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(file), special_tokens={})
    found = docs.select("doc_id", byte_pairs.token_ids(F.col("text"), file).alias("found"))
    rows = found.select("doc_id", "found", byte_pairs.token_bytes(F.col("found"), file).alias("bytes")).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.found == plain.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert len(rows) == len(TEXTS) and found.limit(0).count() == 0


def test_reading_ids_takes_little_of_the_decoding():
    encoder = byte_pairs.BytePairs({bytes([i]): i for i in range(256)})
    ids = list(range(256)) * 2000
    rows = pa.array([ids, None, []], pa.list_(pa.int32()))
    assert encoder.decode_rows(rows).to_pylist() == [bytes(ids), b"", b""]
    whole, joining = (min(timeit.repeat(run, number=1, repeat=5)) for run in (lambda: encoder.decode_rows(rows), lambda: encoder.decode(ids)))
    assert whole < 4 * joining


def test_shared_ends():
    rng = random.Random(0)
    for _ in range(500):
        a, b = (sorted({*rng.sample(range(1, 90), rng.randint(0, 80)), 90}) for _ in range(2))
        left, right = alignment.shared_ends(a, b)
        assert [a[i] for i in left] == [b[j] for j in right] == sorted({*a} & {*b})


def test_alignment_against_a_plain_walk(docs):
    bpe, model = vocabulary("byte_bpe_50k.json"), vocabulary()
    tokens = alignment.byte_level_tokens(bpe)
    of = {i: token for token, i in tokens.items()}
    first = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=tokens, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    aligned = alignment.align(docs, bpe, model)
    counts = {r.link: (r.n, r.best) for r in alignment.link_counts(aligned).collect()}
    links = Counter()
    for row in aligned.collect():
        text = TEXTS[row.doc_id] or ""
        a, b = first.encode_ordinary(" " + text), second.encode(text)
        surface = [bytes([int(p[1:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        if not text or b"".join(surface) != (" " + text).encode():
            assert (row.n_a, row.n_b, row.groups, row.links) == (0, 0, "", [])
            continue
        ends_a, ends_b = list(accumulate(len(of[i]) for i in a)), list(accumulate(map(len, surface)))
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links[a[to_i - 1] << 32 | b[to_j - 1]] += 1
            i, j = to_i, to_j
        assert (row.n_a, row.n_b, row.groups, len(row.links)) == (len(a), len(b), ";".join(groups), len(groups))
    assert {link: n for link, (n, _) in counts.items()} == links
    support = aligned.select(alignment.link_support(F.col("links"), alignment.link_counts(aligned)).alias("s")).agg(F.sum("s.count_sum")).first()[0]
    assert support == sum(n * n for n in links.values())
    assert alignment.align(docs.limit(0), bpe, model).count() == 0


def _collocations(rows, least):
    """The same by plain counting of every phrase."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f = Counter()
        for own, text in rows:
            for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").lower()) if (own or "und") == lang else ():
                words = re.findall("[^ \t]+", piece)
                f[()] += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in held.items():
            if p not in inner:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p), f[p[:cut]], f[p[cut:]]))
        out += [(lang, at + 1, p, -a, left, right, f[()], -score) for at, (score, a, p, left, right) in enumerate(sorted(found))]
    return sorted(out)


def test_collocations_against_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    rng = random.Random(4)
    rows = [(rng.choice(["en", None]), "".join(rng.choice(["New york", "the", "of", "a", "été", "x"]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(30))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", "one word"), ("en", "a a a a a a " * 50)]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5)).collect()
    assert sorted(map(tuple, got)) == _collocations(rows, 30)
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_shared_passage_makes_few_pairs(spark, monkeypatch, scratch):
    """2,000 different texts over 200 partitions share a passage; pairs to compare stay in proportion to the texts."""
    rng = random.Random(6)
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, " ".join(f"own{rng.randrange(10**9)}" for _ in range(60)) + " " + passage) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(200).write.parquet(scratch + "/shared_passage")
    made, save = [], jaccard.saved

    def saved(frame):
        out = save(frame)
        if out.columns == ["a", "b"]:
            made.append(out.count())
        return out

    monkeypatch.setattr(jaccard, "saved", saved)
    got = jaccard.near_copies(spark.read.parquet(scratch + "/shared_passage"))
    assert got.where("component_id = doc_id").count() == 2000 and sum(made) < 4000
