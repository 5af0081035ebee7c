"""Each text operator against a plain version in Python, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from marquee.llm import html_text, jaccard, lines, mixing, pieces, quality, sharding, substrings, toxicity, vectors
from marquee.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "é" * 300, "x " * 400, "\n\n", "same words here", "same words here", "word " * 3000]
SCHEMA = "doc_id long, text string, source string, n_chars long, kept boolean, id long, size long"


def prose(rng: random.Random, words: int) -> str:
    """Made-up text in lines of about twelve words."""
    out = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(1, 7))) for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in out)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = [prose(rng, rng.randint(3, 250)) for _ in range(40)]
    passage = prose(rng, 60)
    near = [" ".join("changed" if rng.random() < 0.01 else w for w in base[i % 4].split(" ")) for i in range(40)]
    return [*ODD, *base, *base[:5], *near, *(prose(rng, 30) + passage + prose(rng, 30) for _ in range(8))]


@pytest.fixture(scope="module")
def docs(spark, texts, scratch):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0, True, 5, 6) for i, t in enumerate(texts)]
    path = os.path.join(scratch, "llm_docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (8, 9), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected(links).collect()} == {2: 2, 3: 2, 4: 2, 5: 2, 8: 8, 9: 8}


def test_quality_counts(docs, texts, nothing):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        words, seen, later = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                later += line in seen
                seen.add(line)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), later, len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.quality_verdicts(nothing).count() == 0


def test_common_lines_deplete_documents(spark):
    menu = "\n".join(f"menu entry number {i} of this host" for i in range(30))
    rng = random.Random(1)
    own = [prose(rng, 300) for _ in range(30)]
    rows = [(i, f"{menu}\n{t}" if i % 2 else f"{menu}\nonly {i}", "h") for i, t in enumerate(own)]
    got = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: bool(i % 2) for i in range(30)}


def test_common_lines_count_in_large_hosts(spark):
    rng = random.Random(2)
    menu = prose(rng, 200)
    rows = [(i, f"{menu}\nonly {i}" if i % 33 == 0 else prose(rng, 100), "h") for i in range(1000)]
    got = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("not base_failed").collect()}
    assert got == {i: i % 33 != 0 for i in got} and len(got) > 990


def test_shards(docs, texts, nothing):
    rows = sharding.assign_shards(docs, 5).collect()
    for shard in range(5):
        own = [r.slot for r in rows if r.shard == shard]
        assert sorted(own) == list(range(len(own)))
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text)) and r.grown_shard in (r.shard, 5)
    moved = sharding.jump_hash(np.arange(100_000, dtype=np.uint64), 10) != sharding.jump_hash(np.arange(100_000, dtype=np.uint64), 11)
    assert abs(moved.mean() - 1 / 11) < 0.01
    assert sharding.assign_shards(nothing).count() == 0


@pytest.mark.parametrize("frequent_from", [3, 10**9])
def test_near_copies_equal_all_pairs(docs, texts, nothing, frequent_from):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = jaccard.near_copies(docs, frequent_from=frequent_from).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    if frequent_from == 3:
        assert {r.doc_id for r in jaccard.drop_near_copies(docs).collect()} == {i for i, r in enumerate(root) if i == r}
        assert jaccard.near_copies(nothing).count() == 0


def test_prefix_keys_find_every_similar_pair():
    rng = np.random.default_rng(0)
    for size in (6, 7, 20, 63, 64, 150, 400):
        for share in (0.0, 0.5, 1.0):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            gone = rng.integers(0, int(0.15 * size) + 1)
            b = np.unique(rng.permutation(a)[gone:])
            while 100 * len(b) < 85 * len(a):
                b = np.unique(np.append(b, a[~np.isin(a, b)][:1]))
            common = lambda x: (x >> np.uint64(5)) % np.uint64(100) < np.uint64(int(100 * share))
            assert len(a) == len(b) or np.isin(jaccard.prefix_keys(a, common(a), 85), jaccard.prefix_keys(b, common(b), 85)).any()


def test_repeated_runs_of_lines(docs, texts, nothing):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        full = [(n, x.strip("\t\x0b\x0c\r ")) for n, x in enumerate(own) if WORD.search(x)]
        gone = set()
        for at in range(len(full) - 1):
            run = (full[at][1], full[at + 1][1])
            if run in seen:
                gone |= {full[at][0], full[at + 1][0]}
            seen.add(run)
        for n, line in full:
            if len(WORD.findall(line)) >= 50:
                if line in seen:
                    gone.add(n)
                seen.add(line)
        left = "\n".join(x for n, x in enumerate(own) if n not in gone) if gone else text
        if not gone or WORD.search(left):
            want[i] = left
    got = lines.drop_repeated_runs(docs)
    assert got.columns == docs.columns and {r.doc_id: r.text for r in got.collect()} == want
    assert lines.drop_repeated_runs(nothing).count() == 0


def test_long_lines_go_without_their_neighbours(spark):
    passage, short = " ".join(f"word{i}" for i in range(50)), " ".join(f"word{i}" for i in range(49))
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n {passage}\nd"), (3, passage), (4, f"e\n{short}\nf"), (5, f"g\n{short}\nh"), (6, short)]
    got = lines.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.text for r in got.collect()} == {i: t for i, t in rows if i != 3} | {2: "c\nd"}


@pytest.mark.parametrize("most_contexts", [2, substrings.MOST_CONTEXTS])
def test_repeated_strings(docs, texts, nothing, most_contexts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + 40] for b in data for i in range(len(b) - 39))
    got = {r.doc_id: tuple(r)[1:] for r in substrings.remove_repeats(docs, 40, most_contexts).collect()}
    for i, b in enumerate(data):
        left = bytearray(b"1" * len(b))
        for at in range(len(b) - 39):
            if counts[b[at : at + 40]] > 1:
                left[at : at + 40] = b"0" * 40
        kept = bytes(x for x, y in zip(b, left) if y == 49)
        assert got[i] == (len(b), len(b) - len(kept), len(re.findall(b"0+", left)), hashlib.sha256(kept).hexdigest())
    assert substrings.remove_repeats(nothing).count() == 0


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in sources}
    weight = dict(zip(sources, (3, 1, 2, 3)))
    target, open_ = {}, set(sources)
    while True:  # hand out by weight, stop full sources, share the excess again
        rest = 1.5 * total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        open_ -= full
    target |= share
    for r in rows:
        assert r.target == pytest.approx(target[r.source]) and r.taken in (0, r["size"], 2 * r["size"])
    for s in sources:
        taken = sum(r.taken for r in rows if r.source == s)
        assert abs(taken - target[s]) <= max(r["size"] for r in rows if r.source == s)
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    assert mixing.mixed(docs).count() == sum(r.taken // r["size"] for r in rows if r["size"])
    assert mixing.mix_sources(nothing).count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_restore_texts_and_have_the_best_score(docs, texts, nothing, model):
    encoded = pieces.encode_pieces(docs, model)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.encode_pieces(nothing, model).count() == 0
    vocabulary = pieces.Pieces(model)
    scores = {key: own for key, (_, own, _) in vocabulary.automaton.items()}
    for text in ("▁a  b▁\x00", "日本 😀 the understanding", "<s> <0x41>", "lowest  newer"):
        assert vocabulary.decode(vocabulary.encode(text)) == text
        padded = " " + text
        best = [0.0]
        for end in range(1, len(padded) + 1):  # every piece and every single character
            ways = [best[at] + scores[padded[at:end]] for at in range(end) if padded[at:end] in scores]
            best.append(max([*ways, *([] if padded[end - 1] in scores else [best[end - 1] + vocabulary.unknown])]))
        surface, total, at = [vocabulary.surface[i] for i in vocabulary.encode(text)], 0.0, 0
        byte_pieces = set(vocabulary.bytes.values())
        unknown = b"".join(vocabulary.surface[i] for i in vocabulary.encode(text) if i in byte_pieces).decode()
        total = sum(scores[vocabulary.surface[i].decode()] for i in vocabulary.encode(text) if i not in byte_pieces)
        assert total + vocabulary.unknown * len(unknown) == pytest.approx(best[-1])


def test_articles_of_pages(spark):
    # Made-up pages: one with an article element, one without any helpful element.
    story = "<h1>Title</h1><p>First <b>bold</b>ness &amp; more, with quite a few words to make a text.</p><p>Ok.</p>"
    want = "Title First boldness & more, with quite a few words to make a text. Ok."
    first = f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article>{story}</article><footer>(c) us</footer><script>var a='</p>'</script>"
    second = f"<body><div id=header>My site</div><div>{story}</div><div class='cookie-notice'>We use cookies to make this site better for you.</div><section id=comments><p>Great text, thanks for all the words in it!</p></section>"
    rows = [(1, "u", first), (2, None, second), (3, "v", None), (4, "w", ""), (5, "x", "<div><p")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: (want, len(want)), 2: (want, len(want)), 3: ("", 0), 4: ("", 0), 5: ("", 0)}


@pytest.mark.parametrize(
    ("inside", "want"),
    [
        ("<p>{long}</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", "{long} So x=2 holds."),
        ("<div class=entry-header><h1>A title</h1></div><p>{long}</p>", "A title {long}"),
        ("<p>{long}</p><div><p>Nice one, thanks a lot!</p></div>", "{long}"),
        ("<p>{long}</p><h3>2 Comments</h3><div><p>{long}</p></div>", "{long}"),
        ("<p>{long}</p><article><p>Nice one, thanks a lot!</p></article>", "{long}"),
        ("<p>{long}</p><p><a href=/x>A source</a></p><p>{long}</p>", "{long} A source {long}"),
        ("<p>{long}</p><ul><li>One<li>Two</ul><section><h2>More</h2><p>Yes.</p></section>", "{long} One Two More Yes."),
        ("<div><p>Hi</p></div>", "Hi"),
        ("<p>{long}</p><h2>Comments</h2>", "{long} Comments"),
    ],
)
def test_what_belongs_to_an_article(inside, want):
    # Made-up pages.
    long = "This paragraph has enough words to look like the text of an article, whatever stands around it."
    page = f"<body><nav><a href=/>Home</a></nav><article>{inside}</article><p>Call us today.</p><footer>(c)</footer></body>"
    assert html_text.main_text(page.replace("{long}", long)) == want.replace("{long}", long)


def test_cut_corrects_the_classifier():
    long = "<p>This paragraph has enough words to look like the text of an article, whatever stands around it.</p>"
    found = html_text.blocks(f"<article>{long}<p><a href=/x>A source</a></p>{long}</article>")
    assert [cost > 0 for cost in html_text.costs(found)] == [True, False, True]


@pytest.mark.parametrize("block", ["<p>Some words of a text here.</p>", "<div><p>Short</p></div>", "<p><a href=/x>Short</a></p>", "<div><b>x", "</i><p>Word"])
def test_long_pages_take_time_in_proportion(block):
    start = time.process_time()
    html_text.main_text(f"<article>{block * 16000}</article>")
    assert time.process_time() - start < 4


def test_no_pages(spark):
    # A column that clashes with one of the result is left out.
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string, text int")).collect() == []


def test_minimum_cut_equals_best_labelling():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = 7
        costs = rng.integers(-5, 6, n).tolist()
        edges = [(i, j, int(rng.integers(0, 4))) for i in range(n) for j in range(i) if rng.random() < 0.5]
        price = lambda side: sum(c for c, s in zip(costs, side) if c > 0 and not s) - sum(c for c, s in zip(costs, side) if c < 0 and s) + sum(w for a, b, w in edges if side[a] != side[b])
        assert price(html_text.cut(list(costs), edges)) == min(price([k >> i & 1 for i in range(n)]) for k in range(1 << n))


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * 0.12 * (i >= 40)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 0), (402, [0.0] * 16, 0), (403, [float("nan")] * 16, 1), (404, rows[1][1], None), (405, [None] * 16, 1)]
    unit = np.array([r[1] for r in rows[:401]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:401]])
    links = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels)).sum(1) - 1
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    found = np.array([got[i].n_links for i in range(401)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(401, 406))


def test_large_groups_of_near_vectors_keep_their_links(spark, scratch):
    # Made-up vectors: one group of 20,000 near copies, which many shards share, and single ones around it.
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    group = centre / np.linalg.norm(centre) + rng.normal(size=(20_000, 64)) * 0.23 / 8
    data = np.concatenate([group, rng.normal(size=(2_000, 64))]).astype(np.float32)
    unit = data / np.linalg.norm(data.astype(float), axis=1)[:, None]
    links = np.concatenate([(unit[at : at + 1000] @ unit.T >= 0.93).sum(1) - 1 for at in range(0, len(unit), 1000)])
    path = os.path.join(scratch, "near_group")
    pd.DataFrame({"vec_id": np.arange(len(data)), "embedding": list(data), "label": 1}).to_parquet(path)
    rows = spark.read.parquet(path).repartition(8)
    got = vectors.near_vectors(rows).toPandas().sort_values("vec_id")
    assert (got.n_links.to_numpy() <= links).all() and got.n_links.sum() >= 0.999 * links.sum() > 10**8
    assert (got.component_id[:20_000][links[:20_000] > 0] == 0).all() and got.kept.sum() == 1 + (links == 0).sum()


def test_toxicity_knows_misspelt_words(spark):
    # Made-up texts: the insult "dumbhead" stands in toxic ones, and misspelt in those that are held out.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words, toxic = prose(rng, 60).split(), i % 3 == 0
        held = zlib.crc32(str(i).encode()) % 5 == 0
        for at in (5, 25, 45) if toxic else ():
            words[at] = rng.choice(["dumbheadd", "ddumbhead", "dumbheads"]) if held else "dumbhead"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "text")]
    got = toxicity.toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 600]
    toxic, clean = ([r.score for r in held if (r.doc_id % 3 == 0) == kind] for kind in (True, False))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.95
    assert all(r.predicted == 0 for r in got if r.doc_id in (1000, 1001))


@pytest.mark.parametrize("task", ["shingles", "toxicity"])
def test_tasks_hold_few_texts_at_once(task):
    import tracemalloc

    import pyarrow as pa

    from marquee.llm.text import slices

    # Made-up words: 4,000 texts of 300 different ones.
    words = np.random.default_rng(1).integers(1 << 40, size=(4000, 300)).astype(str)
    batch = pa.record_batch({"text": pa.array([" ".join(x) for x in words])})
    model = toxicity.ToxicityModel(np.ones(toxicity.BUCKETS, np.float32), 0.0)
    tracemalloc.start()
    try:
        if task == "shingles":
            held = sum(len(x) // 4 for part in jaccard._dealt(iter([batch]), 4, 64) for x in part["held"].to_pylist())
            assert held == 4000 * 297
        else:
            assert sum(len(model.scores(part)) for _, part in slices(batch["text"])) == 4000
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
