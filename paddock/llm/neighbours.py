"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt into shards, each with a tree of its own. A shard's vectors reach its task
ahead of the queries, so each tree is built once and every vector is shuffled once, however
many queries follow. A tree node splits its
vectors by their distance to a vantage point. A search looks first on the query's
side; by the triangle inequality the other side can hold something better only if its
border is nearer than the worst neighbour found so far. ``reach`` scales that distance: 1
is exact, less skips more. One more coordinate, which gives all vectors of a shard the
same length, makes the largest inner product the shortest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard: what one task holds, whatever the size of the table.
SHARD_ROWS = 16_384
LEAF_ROWS = 256
#: Candidates kept beside the wanted ones, until their scores are computed exactly.
SPARE = 5


class VantagePointTree:
    """Distinct vectors of one shard; ``ids`` of equal vectors in rising order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, first, inverse = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        rank = np.argsort(np.argsort(first))  # number distinct vectors by their smallest id
        inverse = rank[inverse.ravel()]
        self.vectors = vectors[np.sort(first)]
        by_vector = np.argsort(inverse, kind="stable")
        self.ids, self.starts = ids[by_vector], np.searchsorted(inverse[by_vector], np.arange(len(first) + 1))
        squares = (self.vectors**2).sum(axis=1)
        self.longest = float(squares.max())
        self.placed = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.root = self.split(np.arange(len(first)))

    def split(self, members: np.ndarray) -> tuple:
        if len(members) <= LEAF_ROWS:
            return (members,)
        centre = self.placed[members].mean(axis=0)
        point = self.placed[members[((self.placed[members] - centre) ** 2).sum(axis=1).argmax()]]
        distance = np.sqrt(((self.placed[members] - point) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(members) // 2
        border = distance[order[half]]
        return point, border, self.split(members[order[:half]]), self.split(members[order[half:]])

    def search(self, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``k`` best distinct vectors (-1: none) and their inner products."""
        best = np.full((len(queries), k), -1)
        score = np.full((len(queries), k), -np.inf)
        squares = (queries**2).sum(axis=1)
        placed = np.column_stack([queries, np.zeros(len(queries))])

        def visit(node: tuple, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if len(node) == 1:
                found = queries[rows] @ self.vectors[node[0]].T
                better = (found >= score[rows, -1:]).any(axis=1)
                rows, found = rows[better], found[better]
                every = np.hstack([score[rows], found])
                members = np.hstack([best[rows], np.broadcast_to(node[0], found.shape)])
                order = np.lexsort((members, -every), axis=1)[:, :k]
                score[rows], best[rows] = np.take_along_axis(every, order, 1), np.take_along_axis(members, order, 1)
                return
            point, border, inside, outside = node
            distance = np.sqrt(np.maximum(0, ((placed[rows] - point) ** 2).sum(axis=1)))
            near = distance < border
            for own, side, other in ((near, inside, outside), (~near, outside, inside)):
                visit(side, rows[own])
                worst = np.sqrt(np.maximum(0, self.longest + squares[rows[own]] - 2 * score[rows[own], -1]))
                visit(other, rows[own][np.abs(distance[own] - border) <= reach * worst + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return best, score


def nearest(tree: VantagePointTree, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float) -> Iterator[tuple]:
    """(query id, vector id, inner product) of each query's ``k`` best other vectors of a shard."""
    best, _ = tree.search(queries, k + 1 + SPARE, reach)
    for query_id, query, found in zip(query_ids.tolist(), queries, best, strict=True):
        found = found[found >= 0]
        scores = (tree.vectors[found] * query).sum(axis=1)  # the same for equal vectors in every shard
        rows = [
            (-score, vec_id)
            for vector, score in zip(found.tolist(), scores.tolist(), strict=True)
            for vec_id in tree.ids[tree.starts[vector] : min(tree.starts[vector] + k + 1, tree.starts[vector + 1])].tolist()
            if vec_id != query_id
        ]
        for score, vec_id in sorted(rows)[:k]:
            yield query_id, vec_id, -score


def matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["embedding"].to_list()).astype(np.float64)


def search_shards(batches: Iterator[pd.DataFrame], k: int, reach: float) -> Iterator[pd.DataFrame]:
    """Answers to the queries of each shard, whose vectors come first."""
    current, stored, tree = None, None, None
    for batch in batches:
        for shard, rows in batch.groupby(["size", "shard"], sort=False):
            if shard != current:
                current, stored, tree = shard, rows.iloc[:0], None
            vectors, queries = rows[~rows["asks"]], rows[rows["asks"]]
            if len(vectors):
                stored = pd.concat([stored, vectors]).drop_duplicates("vec_id")
            if len(queries) and len(stored):
                tree = tree or VantagePointTree(stored["vec_id"].to_numpy(), matrix(stored))
                found = nearest(tree, queries["vec_id"].to_numpy(), matrix(queries), k, reach)
                yield pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = 1.0) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The nearest
    vector has the largest inner product in double precision; of equal ones, the smaller
    ``vec_id`` comes first. A query is not its own neighbour. Rows without an id and
    vectors that are null, empty, zero or not finite take no part; vectors are compared
    with those of their own length. Repeated rows count once.

    ``reach`` from 0 to 1 scales the distance within which a search looks across a border;
    1 finds every neighbour.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .withColumn("size", F.size("embedding"))
        )

    stored, asked = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    shards = math.ceil(stored.count() / SHARD_ROWS) or 1
    own_shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = stored.select("*", own_shard.alias("shard"), F.lit(False).alias("asks")).unionByName(
        asked.select("*", every_shard.alias("shard"), F.lit(True).alias("asks"))
    )
    found = (
        rows.repartition("size", "shard")
        .sortWithinPartitions("size", "shard", "asks")
        .mapInPandas(lambda batches: search_shards(batches, k, reach), "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
