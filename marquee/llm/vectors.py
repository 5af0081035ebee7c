"""Near-duplicate vectors by search on a robust-pruned flat graph.

Vectors of one label fall into overlapping shards around sampled centres.  Each
shard gets a graph: every vector keeps those of its nearest ones that no kept one
makes superfluous (robust pruning).  The shards' neighbour lists are united, and
each vector searches the graph of its shards: greedily from the medoid to its
surroundings, then outwards over all neighbours within range.  Each hit is a
cosine in double precision, so no false link can appear.

Large groups of near copies spread over more shards than a vector belongs to.
Vectors with many others in range, and those in range of them, form the crowd.
It is cut into balls around leaders; each vector of it is compared with all balls
that the triangle inequality allows to hold a link.  These comparisons return counts
and the balls that hang together, never the pairs, whose number grows with the
square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.storage import saved
from marquee.llm.text import lists

#: Vectors that a shard holds on average, before overlap.
SHARD_ROWS = 500
#: Centres that are drawn for a label at most; they are held in memory.
MOST_CENTRES = 4096
#: Shards that each vector belongs to.
OVERLAP = 3
#: Nearest vectors that pruning chooses from, and neighbours that it keeps.
POOL, DEGREE = 64, 24
ALPHA = 1.2
#: Others in range, within one shard, from which on a vector belongs to the crowd.
CROWD = 16
#: Vectors of the crowd that one task compares: members of balls, and those that look for links there.
BLOCK_MEMBERS, BLOCK_SEEKERS = 2048, 16384


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def pruned_graph(unit: np.ndarray) -> list[tuple[int, int]]:
    """Edges of the robust-pruned graph over unit vectors, as pairs of rows."""
    n = len(unit)
    pool = min(POOL, n - 1)
    if pool < 1:
        return []
    near, away = np.empty((n, pool), np.int64), np.empty((n, pool))
    for at in range(0, n, 1024):
        block = unit[at : at + 1024]
        cosines = block @ unit.T
        cosines[np.arange(len(block)), at + np.arange(len(block))] = -2
        found = np.argpartition(-cosines, pool - 1, axis=1)[:, :pool]
        near[at : at + 1024], away[at : at + 1024] = found, np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, found, 1), 0))
    # One table of cosines for shards of a usual size; else the few that are needed, each time.
    table = (unit @ unit.T).astype(np.float32) if n <= 8 * SHARD_ROWS else None
    edges, open_ = [], np.ones((n, pool), bool)
    rows = np.arange(n)
    for _ in range(DEGREE):
        best = np.where(open_, away, np.inf).argmin(1)
        rows = rows[open_[rows, best[rows]]]
        if not len(rows):
            break
        kept = near[rows, best[rows]]
        edges.append(np.stack([rows, kept], 1))
        # A candidate that lies nearer to the kept vector than to its own row is reached through it.
        between = np.einsum("ijk,ik->ij", unit[near[rows]], unit[kept]) if table is None else table[near[rows], kept[:, None]]
        between = np.sqrt(np.maximum(2 - 2 * between, 0))
        open_[rows] &= ALPHA * between > away[rows]
        open_[rows, best[rows]] = False
    return np.concatenate(edges)


def range_search(unit: np.ndarray, neighbours: np.ndarray, least: float, seekers: np.ndarray) -> np.ndarray:
    """Pairs of rows with a cosine of ``least`` or more that the graph leads to from the rows ``seekers``.

    ``neighbours`` has a line for each row, filled up with the row itself.
    """
    n = len(unit)
    seen = np.eye(n, dtype=bool)
    medoid = int((unit @ unit.sum(0)).argmax())
    rows, at = seekers, np.full(n, medoid)
    score = unit @ unit[medoid]
    while len(rows):  # greedy descent: go on to the nearest neighbour while it is nearer
        near = neighbours[at[rows]]
        cosines = np.einsum("ijk,ik->ij", unit[near], unit[rows])
        best = cosines.argmax(1)
        better = cosines[np.arange(len(rows)), best] > score[rows]
        score[rows[better]] = cosines[better, best[better]]
        at[rows[better]] = near[better, best[better]]
        rows = rows[better]
    # Expansion starts where the descent ended and at the vector's own place.
    found = []
    queries, nodes = np.tile(seekers, 2), np.concatenate([seekers, at[seekers]])
    step = max(1, 1_000_000 // neighbours.shape[1])  # bounds the memory of a round
    while len(queries):
        later = queries[step:], nodes[step:]
        near = neighbours[nodes[:step]]
        queries, nodes = np.repeat(queries[:step], near.shape[1]), near.ravel()
        new = np.unique((queries * n + nodes)[~seen[queries, nodes]])
        queries, nodes = new // n, new % n
        seen[queries, nodes] = True
        hit = [np.einsum("ij,ij->i", unit[queries[i : i + 65536]], unit[nodes[i : i + 65536]]) >= least for i in range(0, len(queries), 65536)]
        hit = np.concatenate([np.zeros(0, bool), *hit])
        queries, nodes = queries[hit], nodes[hit]
        found.append(np.stack([queries, nodes], 1))
        queries, nodes = np.concatenate([queries, later[0]]), np.concatenate([nodes, later[1]])
    pairs = np.sort(np.concatenate(found), 1) if found else np.zeros((0, 2), np.int64)
    return np.unique(pairs, axis=0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def crowded(unit: np.ndarray, least: float) -> np.ndarray:
    """Whether a row has ``CROWD`` others in range, or is in range of such a row."""
    blocks = [unit[at : at + 1024] for at in range(0, len(unit), 1024)]
    core = unit[np.concatenate([(x @ unit.T >= least).sum(1) > CROWD for x in blocks])]
    return np.concatenate([(x @ core.T >= least).any(1) for x in blocks])


def _graph(least: float):
    """Edges in both directions, and a row without ``near`` for each vector of the crowd."""

    def graph(shard: pa.Table) -> pa.Table:
        unit, ids = _unit(_matrix(shard.column("vector"))), shard.column("id").to_numpy()
        edges = np.array(pruned_graph(unit), np.int64).reshape(-1, 2)
        edges = np.concatenate([edges, edges[:, ::-1]])
        crowd = ids[crowded(unit, least)]
        near = pa.chunked_array([pa.array(ids[edges[:, 1]], pa.int64()), pa.nulls(len(crowd), pa.int64())])
        return pa.table({"id": np.concatenate([ids[edges[:, 0]], crowd]), "near": near})

    return graph


def _search(least: float):
    def search(shard: pa.Table) -> pa.Table:
        ids = shard.column("id").to_numpy()
        order = np.argsort(ids)
        near = shard.column("near").combine_chunks()
        of, near = np.repeat(np.arange(len(ids)), near.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), near.flatten().to_numpy(zero_copy_only=False)
        place = np.minimum(np.searchsorted(ids[order], near), len(ids) - 1)
        here = ids[order][place] == near
        of, near = of[here], order[place[here]]
        start = np.searchsorted(of, np.arange(len(ids) + 1))
        neighbours = np.tile(np.arange(len(ids))[:, None], (1, max(1, int(np.diff(start).max(initial=0)))))
        neighbours[of, np.arange(len(of)) - start[of]] = near
        seekers = np.flatnonzero(~shard.column("crowd").to_numpy())
        pairs = ids[range_search(_unit(_matrix(shard.column("vector"))), neighbours, least, seekers)]
        return pa.table({"a": pairs.min(1), "b": pairs.max(1)})

    return search


def _balls(least: float):
    """Each vector with the leader of its ball, which it links with, and their cosine."""

    def balls(shard: pa.Table) -> pa.Table:
        unit, ids = _unit(_matrix(shard.column("vector"))), shard.column("id").to_numpy()
        leader, cosine, open_ = np.empty(len(ids), np.int64), np.ones(len(ids)), np.arange(len(ids))
        while len(open_):
            near = unit[open_] @ unit[open_[0]]
            own = near >= least
            leader[open_[own]], cosine[open_[own]] = ids[open_[0]], near[own]
            open_ = open_[~own]
        return shard.select(["id", "label", "vector", "copies"]).append_column("leader", pa.array(leader)).append_column("cosine", pa.array(cosine))

    return balls


def _bins(unit: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bins of about ``BLOCK_MEMBERS`` vectors for balls, near ones together."""
    bins, open_, n = np.empty(len(unit), np.int64), np.arange(len(unit)), 0
    while len(open_):
        order = open_[np.argsort(-(unit[open_] @ unit[open_[0]]), kind="stable")]
        taken = max(1, int(np.searchsorted(np.cumsum(sizes[order]), BLOCK_MEMBERS, "right")))
        bins[order[:taken]] = n
        open_, n = np.sort(order[taken:]), n + 1
    return bins


def _blocks(balls: pd.DataFrame, least: float):
    """Each vector of the crowd as a member of its bin, and as a seeker in every bin with a ball that may hold a link."""
    plan, first = {}, 0
    for label, own in balls.groupby("label"):
        unit = _unit(np.stack(own.vector.to_numpy()).astype(np.float64))
        bins, parts = _bins(unit, own["rows"].to_numpy()), -(-int(own["rows"].sum()) // BLOCK_SEEKERS)
        reach = np.cos(np.minimum(np.arccos(np.clip(own.cosine.to_numpy(), -1, 1)) + np.arccos(least), np.pi)) - 1e-6
        plan[int(label)] = unit, reach, bins, pd.Series(bins, own.leader.to_numpy()), parts, first
        first += (int(bins.max()) + 1) * parts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, len(whole), 1024)):
                labels, ids, leaders = (batch.column(c).to_numpy() for c in ("label", "id", "leader"))
                vectors = _unit(_matrix(pa.chunked_array([batch.column("vector")])))
                for label in np.unique(labels):
                    unit, reach, bins, bin_of, parts, start = plan[int(label)]
                    rows = np.flatnonzero(labels == label)
                    row, ball = np.nonzero(vectors[rows] @ unit.T >= reach)
                    row, to = np.unique(np.stack([rows[row], bins[ball]]), axis=1)
                    seek = start + to * parts + ids[row] % parts
                    hold = start + np.repeat(bin_of[leaders[rows]].to_numpy() * parts, parts) + np.tile(np.arange(parts), len(rows))
                    out = batch.select(["id", "vector", "copies", "leader"]).take(pa.array(np.concatenate([row, np.repeat(rows, parts)])))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(np.concatenate([seek, hold])), pa.array(np.arange(len(out)) >= len(row))], ["id", "vector", "copies", "leader", "block", "member"]
                    )

    return deal


def _compare(least: float):
    """For each seeker how many rows it links with here (``others``), and links between leaders whose balls hang together."""

    def compare(block: pa.Table) -> pa.Table:
        ids, copies, leader, member = (block.column(c).to_numpy() for c in ("id", "copies", "leader", "member"))
        unit = _unit(_matrix(block.column("vector")))
        members, seekers = np.flatnonzero(member), np.flatnonzero(~member)
        members = members[np.argsort(leader[members], kind="stable")]
        balls, first = np.unique(leader[members], return_index=True)
        others, links = [np.zeros(0)], [np.zeros((0, 2), np.int64)]
        for at in range(0, len(seekers), 1024):
            own = seekers[at : at + 1024]
            hit = unit[own] @ unit[members].T >= least
            others.append(hit.astype(np.float64) @ copies[members].astype(np.float64) - np.where(np.isin(ids[own], ids[members]), copies[own], 0))
            row, ball = np.nonzero(np.logical_or.reduceat(hit, first, axis=1))
            links.append(np.unique(np.stack([leader[own[row]], balls[ball]], 1), axis=0))
        links, others = np.unique(np.concatenate(links), axis=0), np.concatenate(others).astype(np.int64)
        return pa.table({
            "a": np.concatenate([ids[seekers], links[:, 0]]),
            "b": pa.chunked_array([pa.nulls(len(seekers), pa.int64()), pa.array(links[:, 1])]),
            "others": pa.chunked_array([pa.array(others), pa.nulls(len(links), pa.int64())]),
        })

    return compare


def _assign(points: DataFrame) -> DataFrame:
    """Each point once for each of its shards, those of the nearest centres of its label."""
    counts = points.groupBy("label").count()
    drawn = points.join(counts, "label").withColumn("draw", F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 40)) / F.lit(float(1 << 40)))
    drawn = drawn.where(F.col("draw") * F.col("count") * SHARD_ROWS < F.least(F.col("count"), F.lit(MOST_CENTRES * SHARD_ROWS)))
    centres: dict[int, np.ndarray] = {}
    for label, found in drawn.select("label", "vector").toPandas().groupby("label"):
        centres[int(label)] = _unit(np.stack(found.vector.to_numpy()).astype(np.float64))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, unit = batch.column("label").to_numpy(), _unit(_matrix(pa.chunked_array([batch.column("vector")])))
            shards: list[list[int]] = [[0]] * len(labels)
            for label in np.unique(labels):
                rows = np.flatnonzero(labels == label)
                if label in centres:
                    best = np.argsort(-(unit[rows] @ centres[label].T), axis=1)[:, :OVERLAP]
                    for row, own in zip(rows, best.tolist()):
                        shards[row] = own
            sizes = [len(x) for x in shards]
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(np.concatenate([[], *shards]).astype(np.int32), np.cumsum([0, *sizes]), pa.int32())], ["id", "label", "vector", "shards"])

    spread = points.mapInArrow(assign, "id long, label int, vector array<float>, shards array<int>")
    return spread.select("id", "label", "vector", F.col("shards")[0].alias("home"), F.explode("shards").alias("shard"))


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link if their labels are equal and their vectors' cosine is ``least`` or
    more.  Null labels and vectors that are null, zero, or hold null or non-finite
    parts link with nothing.  Equal vectors are searched once and count as often as
    they occur.  Vectors of one label must have one length.
    """
    vector = F.col("embedding").cast("array<float>")
    fine = F.col("label").isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.when(fine, vector).alias("vector"))
    points = rows.where("vector is not null").groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    points = saved(points.withColumn("id", F.monotonically_increasing_id()))

    shards = saved(_assign(points.select("id", "label", "vector")))
    graph = shards.groupBy("label", "shard").applyInArrow(_graph(least), "id long, near long").distinct()
    graph = saved(graph.groupBy("id").agg(F.collect_list("near").alias("near"), F.bool_or(F.col("near").isNull()).alias("crowd")))
    searched = shards.drop("home").join(graph, "id", "left").withColumn("crowd", F.coalesce("crowd", F.lit(False)))
    pairs = saved(searched.groupBy("label", "shard").applyInArrow(_search(least), "a long, b long").distinct())

    size = points.select("id", "copies")
    crowd = shards.where("shard = home").join(graph.where("crowd").select("id"), "id").join(size, "id")
    crowd = saved(crowd.groupBy("label", "shard").applyInArrow(_balls(least), "id long, label int, vector array<float>, copies long, leader long, cosine double"))
    balls = crowd.groupBy("label", "leader").agg(F.count("*").alias("rows"), F.min("cosine").alias("cosine"), F.max(F.when(F.col("id") == F.col("leader"), F.col("vector"))).alias("vector"))
    blocks = crowd.mapInArrow(_blocks(balls.toPandas(), least), "id long, vector array<float>, copies long, leader long, block long, member boolean")
    compared = saved(blocks.groupBy("block").applyInArrow(_compare(least), "a long, b long, others long"))
    links = pairs.union(crowd.select("id", "leader")).union(compared.where("b is not null").select("a", "b").distinct())

    ends = pairs.select("a", "b").union(pairs.select("b", "a")).join(size.toDF("b", "copies"), "b").select("a", F.col("copies").alias("others"))
    ends = ends.union(compared.where("b is null").select("a", "others")).groupBy("a").agg(F.sum("others").alias("others"))
    found = points.join(ends.withColumnRenamed("a", "id"), "id", "left").join(connected(links).withColumnRenamed("node", "id"), "id", "left")
    found = found.withColumn("root", F.coalesce("root", "id")).withColumn("n_links", F.coalesce("others", F.lit(0)) + F.col("copies") - 1)
    found = found.join(found.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("label", "vector", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
