"""Exact nearest vectors by inner product, searched best-first in metric trees.

Vectors are spread over bounded M-trees. For a query, a node's centre distance
and radius bound the inner product of everything below it, so nodes that cannot
reach the current results are never opened.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

PAGE = 128


@dataclass
class Node:
    """A page of the tree: entries with their distances to the page's own centre.

    Inner pages also hold each child's covering radius and longest vector.
    """

    points: np.ndarray
    to_centre: np.ndarray
    ids: np.ndarray | None = None
    radii: np.ndarray | None = None
    longest: np.ndarray | None = None
    children: list | None = None


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def build_tree(points: np.ndarray, ids: np.ndarray, page: int = PAGE) -> tuple[Node, np.ndarray]:
    """An M-tree over ``points`` (exact integers held as float64) and the centre of its root."""
    centre = points[0]
    if len(points) <= page:
        order = np.argsort(ids, kind="stable")
        return Node(points[order], _distances(points[order], centre), ids=ids[order]), centre
    # Far-apart centres: each next one is the point farthest from those chosen.
    count = int(min(page, max(2, len(points) // page + 1), 32))
    nearest, owner, centres = _distances(points, centre), np.zeros(len(points), dtype=int), [centre]
    while len(centres) < count and nearest.max() > 0:
        centres.append(points[nearest.argmax()])
        far = _distances(points, centres[-1])
        closer = far < nearest
        nearest[closer], owner[closer] = far[closer], len(centres) - 1
    if len(centres) == 1:
        # Equal vectors: no centre can part them, so pages follow the ids.
        order = np.argsort(ids, kind="stable")
        owner[order] = np.arange(len(points)) * count // len(points)
    groups = [np.flatnonzero(owner == k) for k in range(count)]
    built = [build_tree(points[g], ids[g], page) for g in groups if len(g)]
    middles = np.array([c for _, c in built])
    return Node(
        middles,
        _distances(middles, centre),
        radii=np.array([_distances(points[g], c).max() for g, (_, c) in zip([g for g in groups if len(g)], built, strict=True)]),
        longest=np.array([(points[g] ** 2).sum(axis=1).max() for g in groups if len(g)]),
        children=[node for node, _ in built],
    ), centre


def search_tree(root: Node, centre: np.ndarray, query: np.ndarray, k: int, skip=None) -> list[tuple[int, object]]:
    """The ``k`` highest (inner product, id) pairs, ties to smaller ids; entries with id ``skip`` are left out.

    |q|^2 + |x|^2 - 2 q.x is the squared distance, so a lower bound of the
    distance is an upper bound of the inner product. Distances to children are
    first bounded by the triangle inequality from stored distances.
    """
    size, best = query @ query, []
    waiting = [(-np.inf, 0, root, float(np.sqrt(((query - centre) ** 2).sum())))]
    opened = 0

    def bound(distance: np.ndarray, longest) -> np.ndarray:
        return (size + longest - np.maximum(distance - 1e-6 * (1 + distance), 0) ** 2) / 2

    while waiting:
        limit = best[0][0] if len(best) == k else -np.inf
        priority, _, node, distance = heapq.heappop(waiting)
        if -priority < limit:
            break
        if node.children is None:
            scores = node.points @ query
            able = np.flatnonzero((scores >= limit) & (node.ids != skip) if skip is not None else scores >= limit)
            for i in able[np.lexsort((node.ids[able], -scores[able]))][:k]:
                item = (int(scores[i]), -int(node.ids[i]))
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
            continue
        able = np.flatnonzero(bound(np.abs(distance - node.to_centre) - node.radii, node.longest) >= limit)
        exact = _distances(node.points[able], query)
        for i, d, b in zip(able, exact, bound(exact - node.radii[able], node.longest[able]), strict=True):
            if b >= limit:
                opened += 1
                heapq.heappush(waiting, (-float(b), opened, node.children[i], float(d)))
    return [(score, -key) for score, key in sorted(best, reverse=True)]


def nearest_by_product(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector: str = "vector",
    k: int = 10,
    tree_rows: int = 20_000,
    query_rows: int = 500,
) -> DataFrame:
    """For every query row, the ``k`` other rows with the highest inner products: query_id, rank, id and score.

    ``vector`` is an array of longs; rows without an id, or whose vector is NULL
    or holds NULL, take no part, and vectors of another length never meet. Ties go to
    smaller ids. Rows are hashed to trees of about ``tree_rows`` vectors; blocks of
    ``query_rows`` queries visit every tree, and each tree returns ``k`` rows per query.
    """
    v = F.col(f"`{vector}`")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), v.alias("vector"), is_query.alias("asks"))
    rows = materialize(rows.where(F.col("id").isNotNull() & v.isNotNull() & ~F.exists("vector", lambda x: x.isNull())), "vectors")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    trees, blocks = max(1, -(-counts["n"] // tree_rows)), max(1, -(-counts["q"] // query_rows))

    def build(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        built = []
        for width, group in batch.groupby(batch["vector"].map(len)):
            built.append((width, *build_tree(np.stack(group["vector"]).astype(np.float64), group["id"].to_numpy())))
        return pd.DataFrame({"tree": [key[0]], "pages": [pickle.dumps(built)]})

    grown = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees))).groupBy("tree")
    index = materialize(grown.applyInPandas(build, "tree long, pages binary"), "trees")

    def search(key: tuple, pages: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, root, centre in pickle.loads(pages["pages"].iloc[0]) if len(pages) else []:
            for query, point in zip(queries["id"], queries["vector"], strict=True):
                if len(point) == width:
                    hits = search_tree(root, centre, np.asarray(point, dtype=np.float64), k, skip=query)
                    found.extend((query, hit, score) for score, hit in hits)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block")
    asked = rows.where("asks").dropDuplicates(["id"]).select("id", "vector", block)
    asked = asked.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)).cast("array<long>")))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    hits = spread.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block"))
    hits = hits.applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
