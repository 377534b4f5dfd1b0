"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of code words is a
cell of the index.  A vector stands in one cell and looks for neighbours in
the nearest ones, in the order of their distance, as far as the target recall
asks for.  Candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.components import connected_components
from dealerlake.llm.storage import stored

_BLOCK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by Lloyd's algorithm; a centre without points keeps its place."""
    centres = points[np.random.default_rng(3).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


class MultiIndex:
    """Two codebooks and how far a search goes through their grid."""

    def __init__(self, sample: np.ndarray, cells_per_half: int, least_cosine: float, recall: float):
        self.half = sample.shape[1] // 2
        parts = (sample[:, : self.half], sample[:, self.half :])
        self.books = [codebook(p, min(cells_per_half, len(p))) for p in parts]
        self.between = [np.sqrt(distances(b, b)) for b in self.books]
        # How far the search must go shows on made-up neighbours at exactly the least cosine, in random directions.
        noise = np.random.default_rng(5).normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        neighbours = least_cosine * sample + np.sqrt(max(0.0, 1 - least_cosine**2)) * noise
        there = self.homes(neighbours)
        steps = sum(s[np.arange(len(sample)), h] for s, h in zip(self.steps(sample), there))
        self.reach = float(np.quantile(steps, recall)) + 1e-9

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = (vectors[:, : self.half], vectors[:, self.half :])
        return tuple(distances(p, b).argmin(axis=1) for p, b in zip(parts, self.books))

    def steps(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each half, how far (squared) each vector is at least from anything whose nearest centre is another one."""
        for part, book, between in zip((vectors[:, : self.half], vectors[:, self.half :]), self.books, self.between):
            d = distances(part, book)
            home = d.argmin(axis=1)
            beyond = (d - d[np.arange(len(d)), home][:, None]) / np.maximum(2 * between[home], 1e-12)
            yield np.maximum(beyond, 0) ** 2

    def visits(self, vectors: np.ndarray) -> list[list[int]]:
        """Cells for each vector, nearest first: a heap merges the two sorted halves and stops at the reach."""
        found = []
        width = len(self.books[1])
        for a, b in zip(*self.steps(vectors)):
            first, second = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
            a, b = a[first], b[second]
            cells, heap = [], [(a[0] + b[0], 0, 0)]
            while heap and heap[0][0] <= self.reach:
                _, i, j = heappop(heap)
                cells.append(int(first[i]) * width + int(second[j]))
                if j + 1 < len(b):
                    heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            found.append(cells)
        return found


def joined(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parents`` (each points to itself or a smaller number, in the end to its group's) with the groups of ``a`` and ``b`` united, pair by pair."""
    while True:
        while (parents[parents] != parents).any():
            parents = parents[parents]
        low, high = np.minimum(parents[a], parents[b]), np.maximum(parents[a], parents[b])
        apart = low < high
        if not apart.any():
            return parents
        np.minimum.at(parents, high[apart], low[apart])


def compare(members: pd.DataFrame, queries: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between queries and the members of a cell: for each vector how many rows it gained, and one vector of its group.

    A member gains a query only if it does not look into the query's cell itself, so every link counts once on either side.
    """
    if members.empty or queries.empty:
        return pd.DataFrame({"node": [], "other": [], "gained": []})
    m, q = (unit(np.stack([np.frombuffer(v) for v in t["vector"]])) for t in (members, queries))
    nodes, place = np.unique(np.concatenate([members["node"], queries["node"]]), return_inverse=True)
    m_at, q_at = place[: len(members)], place[len(members) :]
    gained, parents = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    m_copies, q_copies, q_home = (np.asarray(c) for c in (members["copies"], queries["copies"], queries["home"]))
    for lo in range(0, len(q), 256):
        i, j = np.nonzero(q[lo : lo + 256] @ m.T >= least_cosine)
        i, j = i[(other := q_at[i + lo] != m_at[j])] + lo, j[other]
        if not len(i):
            continue
        np.add.at(gained, q_at[i], m_copies[j])
        for one in np.unique(j):
            of = i[j == one]
            gained[m_at[one]] += q_copies[of][~np.isin(q_home[of], members["visits"].iloc[one])].sum()
        parents = joined(parents, q_at[i], m_at[j])
    linked = np.flatnonzero((gained > 0) | (parents != np.arange(len(nodes))))
    return pd.DataFrame({"node": nodes[linked], "other": nodes[parents[linked]], "gained": gained[linked]})


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95, recall: float = 0.99, sample_rows: int = 16384) -> DataFrame:
    """(id, n_links, component_id) of each row: how many other rows have a cosine of ``least_cosine`` or more, and the smallest id that links reach.

    Equal vectors are one entry with a count.  A vector that is null or zero,
    holds a null or non-finite component, or has another length than most links with nothing.
    The codebooks come from at most ``sample_rows`` vectors; all vectors are indexed.  Crowded cells
    are compared in blocks, so no task holds more than two blocks of them.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.coalesce(F.exists(vector, lambda x: x != 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    all_rows = stored(rows.select(F.col(id_col).cast("long").alias("id"), F.when(sound, vector).alias("vector")).withColumn("node", F.xxhash64("vector")), "vectors")
    length = all_rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = lambda t: t.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if length is None:
        return alone(all_rows)
    fits = F.coalesce(F.size("vector") == length.n, F.lit(False))
    distinct = stored(all_rows.where(fits).groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("first")), "distinct-vectors")
    sample = distinct.select("vector").orderBy(F.xxhash64("node", F.lit(1))).limit(sample_rows).toPandas()["vector"]
    per_half = int(np.clip(round((distinct.count() / 50) ** 0.5), 2, 1024))
    index = spark.sparkContext.broadcast(MultiIndex(unit(np.stack(sample)), per_half, least_cosine, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                raw = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                first, second = index.value.homes(unit(raw))
                home = first * len(index.value.books[1]) + second
                visits = pa.array(index.value.visits(unit(raw)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in raw], pa.binary()), batch.column(2), pa.array(home, pa.int32()), visits], ["node", "vector", "copies", "home", "visits"])

    placed = stored(distinct.select("node", "vector", "copies").mapInArrow(place, "node long, vector binary, copies long, home int, visits array<int>"), "placed-vectors")
    queries = placed.select(*(F.col(c).alias(c) for c in ("node", "vector", "copies", "home")), F.explode("visits").alias("cell"))
    blocks = lambda t: t.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("n"))
    members = placed.withColumn("cell", F.col("home"))
    sizes = blocks(members).withColumnRenamed("n", "m").join(blocks(queries).withColumnRenamed("n", "q"), "cell")
    part = lambda n: F.pmod(F.xxhash64("node", F.lit(2)), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = members.join(sizes, "cell").select("node", "vector", "copies", "visits", "cell", part(F.col("m")).alias("mb"), every("q").alias("qb"))
    queries = queries.join(sizes, "cell").select("node", "vector", "copies", "home", "cell", part(F.col("q")).alias("qb"), every("m").alias("mb"))
    by = ["cell", "mb", "qb"]
    found = stored(
        members.groupBy(by).cogroup(queries.groupBy(by)).applyInPandas(lambda m, q: compare(m, q, least_cosine), "node long, other long, gained long"), "vector-links"
    )
    gained = found.groupBy("node").agg(F.sum("gained").alias("gained"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = distinct.select("node", "copies", "first").join(gained, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("node", (F.coalesce("gained", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return all_rows.where(fits).join(classes, "node").select("id", "n_links", "component_id").union(alone(all_rows.where(~fits)))
