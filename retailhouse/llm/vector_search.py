"""Nearest neighbours by cosine, found by counting collisions on random lines.

Vectors are scaled to length 1 and projected on random lines; an index keeps the
projections of each line in order. A query opens a window around its own place on
every line, and vectors that fall into the windows of enough lines are verified by
their exact cosine. While the nearest found are still farther than the windows
vouch for, all windows grow by a constant factor, which acts like an index of coarser
buckets without building one.

Vectors and queries are dealt into blocks of bounded size, and each pair of blocks is
searched by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 32
#: Lines on which a vector must be near a query to be verified.
COLLISIONS = 20
GROWTH = 1.4
FIRST_WIDTH = 0.1
BLOCK_ROWS = 16_384


class CollisionIndex:
    """Projections of unit vectors on random lines, each line sorted."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.vectors = vectors
        self.scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        places = self.scaled @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable")
        self.places = np.take_along_axis(places, self.order, axis=0)

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows of the candidates that were verified for ``query``; the true nearest k are most likely among them."""
        unit = query / np.linalg.norm(query)
        centre = unit @ self.lines
        hits = np.zeros(len(self.vectors), np.int64)
        checked = np.zeros(len(self.vectors), bool)
        found = np.zeros(0)
        low = high = np.array([np.searchsorted(self.places[:, j], centre[j]) for j in range(len(centre))])
        width = FIRST_WIDTH
        while True:
            new_low = np.array([np.searchsorted(self.places[:, j], c - width, "left") for j, c in enumerate(centre)])
            new_high = np.array([np.searchsorted(self.places[:, j], c + width, "right") for j, c in enumerate(centre)])
            rings = [self.order[a:b, j] for j, (w, x, y, z) in enumerate(zip(new_low, low, high, new_high, strict=True)) for a, b in ((w, x), (y, z))]
            hits += np.bincount(np.concatenate(rings), minlength=len(hits))
            low, high = new_low, new_high
            fresh = np.flatnonzero((hits >= COLLISIONS) & ~checked)
            checked[fresh] = True
            distances = np.sqrt(np.maximum(0, 2 - 2 * self.scaled[fresh] @ unit))
            found = np.sort(np.concatenate([found, distances]))[:k]
            # a vector at distance d lies within d / 2 of the query's place on most lines if its window is as wide as d
            if checked.all() or len(found) == k and found[-1] <= width:
                return np.flatnonzero(checked)
            width *= GROWTH


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """In double precision, equal for equal rows."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest others of each row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding, all of one length. score is the cosine of the
    original vectors; equal scores are ranked by vec_id. With fewer than ``k`` others, all
    are returned. Vectors that are null, zero, or hold a null, infinite or undefined number
    take no part, nor do rows with a null id. An id that is repeated counts once, with its
    smallest vector, and a row is never its own neighbour.
    """
    v = F.col("embedding")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", "asks")).alias("row")).select("vec_id", "row.*")
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in counts)
    dealt = lambda seed, n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    held = rows.select("vec_id", "embedding", dealt(1, blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = rows.where("asks").select("vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), dealt(2, query_blocks).alias("query_block"))

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(queries):
            ids = data.vec_id.to_numpy()
            index = CollisionIndex(np.stack(data.embedding.to_numpy()))
            for query_id, query in zip(queries.vec_id, queries.embedding, strict=True):
                near = index.search(query, k + 1)
                near = near[ids[near] != query_id]
                scores = cosines(index.vectors[near], query)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
