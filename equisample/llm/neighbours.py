"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors gives a graph of neighbours. The graph is cut into
partitions of equal size that sever few of its edges, and a small classifier
learns in which partitions the neighbours of a vector lie. Every vector is then
stored in its most probable partition; a query visits several of the most probable
ones, where it is compared with all vectors in full precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisample.llm.tables import cut

#: Vectors that the partitions are learned from, and the neighbours of each that the graph holds.
SAMPLE, DEGREE = 8192, 16
#: Vectors that one partition should hold (each one visited returns k of them), and the most that the sample can support.
ROOM, MOST_PARTS = 4096, 128
#: Share of a sample query's neighbours that must lie in the partitions it visits.
COVERED = 0.95
#: Vectors and queries that one task compares at a time.
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not all zero, every component finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(x: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each vector, the ``degree`` others with the largest inner product."""
    found = []
    for a in range(0, len(x), 256):
        near = x[a:a + 256] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        found.append(np.argpartition(-near, degree, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) of equal size, halving it again and again.

    Each half is cut at the median of a vector that changes little along the edges:
    the slowest one to fade when every node takes on the mean of its neighbours.
    """
    label, rng = np.zeros(len(graph), dtype=np.int64), np.random.default_rng(7)
    while parts > 1:
        v = rng.standard_normal(len(graph))
        size = np.bincount(label)
        for _ in range(60):
            inside = label[graph] == label[:, None]
            near = (v[graph] * inside).sum(axis=1)
            back = np.bincount(graph.ravel(), (v[:, None] * inside).ravel(), len(graph))
            weight = inside.sum(axis=1) + np.bincount(graph.ravel(), inside.ravel(), len(graph)) + 1
            v = (near + back + v) / weight
            v -= (np.bincount(label, v) / size)[label]
            v /= np.sqrt(np.bincount(label, v * v) / size)[label] + 1e-12
        order = np.lexsort((v, label))
        starts = np.concatenate(([0], np.cumsum(size)))[:-1]
        rank = np.empty(len(v), dtype=np.int64)
        rank[order] = np.arange(len(v)) - starts[label[order]]
        label = 2 * label + (rank >= (size // 2)[label])
        parts //= 2
    return label


class Router:
    """A softmax classifier from a vector to the partitions of its neighbours."""

    def __init__(self, x: np.ndarray, graph: np.ndarray, label: np.ndarray, own: np.ndarray, parts: int, rounds: int = 150):
        self.centre, self.scale = x.mean(axis=0), x.std() + 1e-12
        z = self._inputs(x)
        near = np.zeros((len(x), parts), dtype=np.float32)
        np.add.at(near, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1 / (graph.shape[1] + 4))
        near[np.arange(len(x)), own] += 4 / (graph.shape[1] + 4)
        self.w = np.zeros((z.shape[1], parts), dtype=np.float32)
        m, s = np.zeros_like(self.w), np.zeros_like(self.w)
        for t in range(1, rounds + 1):
            g = z.T @ (self._softmax(z @ self.w) - near) / len(x) + 1e-5 * self.w
            m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
            self.w -= 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate(((x - self.centre) / self.scale, np.ones((len(x), 1))), axis=1).astype(np.float32)

    @staticmethod
    def _softmax(a: np.ndarray) -> np.ndarray:
        e = np.exp(a - a.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def most_probable(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable partitions of each vector, best first."""
        return np.argsort(-(self._inputs(x) @ self.w), axis=1, kind="stable")[:, :n]


def learn(vectors: DataFrame, count: int) -> tuple[Router | None, int]:
    """The router, from at most ``SAMPLE`` vectors, and how many partitions a query has to visit.

    The more the vectors cluster, the fewer these are: a quarter of the sample, from
    which the router does not learn, tells how far down its list the partitions of
    their neighbours stand. A small table is a single partition.
    """
    parts = 1
    while parts < MOST_PARTS and parts * ROOM < count:
        parts *= 2
    if parts == 1:
        return None, 1
    sample = (vectors.select("id", F.col("v").cast("array<float>").alias("v")).orderBy(F.xxhash64("id"), "id")
              .limit(SAMPLE).select("v").toArrow()["v"].combine_chunks())
    x = sample.flatten().to_numpy().reshape(len(sample), -1)
    graph = neighbour_graph(x)
    label, test = balanced_parts(graph, parts), np.arange(len(x)) % 4 == 0
    router = Router(x[~test], graph[~test], label, label[~test], parts)
    order = router.most_probable(x, parts)
    place = np.argsort(order, axis=1)[test]
    needed = np.take_along_axis(place, order[graph[test], 0], axis=1)
    return router, int(np.quantile(needed, COVERED, method="higher")) + 1


def _compare(k: int):
    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, c = candidates["id"].to_numpy(), np.stack(candidates["v"].to_numpy())
        out = []
        for a in range(0, len(queries), 256):
            part = queries.iloc[a:a + 256]
            q = np.stack(part["v"].to_numpy())
            near = q @ c.T
            near[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            edge = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            slack = 1e-9 * (1 + np.abs(edge))  # so that no tie is lost to rounding
            row, col = np.nonzero((near >= (edge - slack)[:, None]) & np.isfinite(near))
            score = (q[row] * c[col]).sum(axis=1)
            order = np.lexsort((ids[col], -score, row))
            row, col, score = row[order], col[order], score[order]
            first = np.searchsorted(row, row)
            best = np.arange(len(row)) - first < k
            out.append(pd.DataFrame({"query_id": part["id"].to_numpy()[row[best]], "vec_id": ids[col[best]], "score": score[best]}))
        return pd.concat(out)

    return compare


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by inner product in double precision.

    ``vectors`` needs vec_id and embedding; other columns are ignored. ``is_query``
    is a condition on them. Vectors that are null or zero, or hold a null or a
    non-finite component, take no part, nor do those of another length than most.
    Ties go to the smaller vec_id; a query is never its own neighbour.

    Returns query_id, rank (from 1), vec_id, score.
    """
    rows = cut(vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("query")))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (lengths["n"] if lengths else 0))
    router, visited = learn(rows, lengths["count"] if lengths else 0)

    def routes(n: int) -> Column:
        if router is None:
            return F.array(F.lit(0))

        @F.pandas_udf("array<int>")
        def route(v: pd.Series) -> pd.Series:
            return pd.Series(list(router.most_probable(np.stack(v.to_numpy()), n)))

        return route("v")

    stored = cut(rows.select("id", "v", F.get(routes(1), F.lit(0)).alias("part")))
    asked = cut(rows.where("query").select("id", "v", F.explode(routes(visited)).alias("part")))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # Full partitions, and partitions that many queries visit, are split; every pair of splits meets once.
    splits = cut(blocks(stored, "ours").join(blocks(asked, "theirs"), "part"))

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return df.join(splits, "part").select(*(F.col(c).alias(c) for c in ("id", "v", "part")), mine.alias(own), F.explode(
            F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    keys = ["part", "ours", "theirs"]
    found = (placed(asked, "theirs", "ours").groupBy(*keys).cogroup(placed(stored, "ours", "theirs").groupBy(*keys))
             .applyInPandas(_compare(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
