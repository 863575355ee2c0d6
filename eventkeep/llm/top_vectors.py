"""Exact search for the vectors with the largest inner products, by ball trees.

The vectors are dealt to shards, each with a ball tree. A search visits the
balls in order of the largest inner product they can hold, and skips those
below the k-th best score so far. Queries search one shard first and take their
k-th score along to all others, where it rules out most balls from the start.
"""

from __future__ import annotations

import heapq
import io

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.llm.common import stored

SHARD_ROWS = 1 << 13
BLOCK_QUERIES = 1 << 11
LEAF = 128
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Vectors in the order of the tree's leaves, and its balls: rows first to end, centre, radius.

    The children of ball i are 2 i + 1 and 2 i + 2; a ball of at most LEAF rows has none.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, centres: np.ndarray, radii: np.ndarray):
        self.ids, self.vectors, self.bounds, self.centres, self.radii = ids, vectors, bounds, centres, radii

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        order, bounds, depth = np.arange(len(ids)), [(0, len(ids))], 0
        while len(ids) > LEAF << depth:
            for first, end in bounds[(1 << depth) - 1 :]:
                rows = vectors[order[first:end]]
                far = rows[np.argmax(((rows - rows.mean(0)) ** 2).sum(1))]
                other = rows[np.argmax(((rows - far) ** 2).sum(1))]
                order[first:end] = order[first:end][np.argsort(rows @ (far - other), kind="stable")]
                bounds += [(first, (first + end) // 2), ((first + end) // 2, end)]
            depth += 1
        ids, vectors = ids[order], vectors[order]
        centres = np.stack([vectors[a:b].mean(0) for a, b in bounds])
        radii = np.array([np.sqrt(((vectors[a:b] - c) ** 2).sum(1).max()) for (a, b), c in zip(bounds, centres)])
        return cls(ids, vectors, np.array(bounds), centres, radii)

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> BallTree:
        with np.load(io.BytesIO(content)) as parts:
            return cls(**parts)

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ids and scores of up to k rows that score at least ``least``, best first.

        Free places have the score -inf. A query's own id is no result.
        """
        scores = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo("i8").max)
        norms = np.sqrt((queries**2).sum(1))

        def reach(ball: int, rows: np.ndarray) -> tuple[float, int, np.ndarray]:
            most = queries[rows] @ self.centres[ball] + norms[rows] * self.radii[ball]
            most += 1e-9 * (1 + norms[rows] * (np.abs(self.centres[ball]).sum() + self.radii[ball]))  # rounding
            rows = rows[most >= np.maximum(least, scores[:, -1])[rows]]
            return -float(most.max(initial=-np.inf)), ball, rows

        heap = [reach(0, np.arange(len(ids)))]
        while heap:
            _, ball, rows = heapq.heappop(heap)
            rows = reach(ball, rows)[2]
            if not len(rows):
                continue
            if 2 * ball + 2 < len(self.bounds):
                for child in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(heap, reach(child, rows))
                continue
            first, end = self.bounds[ball]
            score = queries[rows] @ self.vectors[first:end].T
            score[ids[rows][:, None] == self.ids[None, first:end]] = -np.inf
            better = score.max(1) >= np.maximum(least, scores[:, -1])[rows]
            rows, score = rows[better], score[better]
            both = np.concatenate([scores[rows], score], 1)
            names = np.concatenate([found[rows], np.broadcast_to(self.ids[first:end], score.shape)], 1)
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        scores[scores < least[:, None]] = -np.inf
        return found, scores


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` best of ``vectors`` for each of ``queries``.

    Both have vec_id and vector, an array of whole numbers whose inner products
    stay below 2**53. Ties go to the smaller vec_id. A query has no result with
    its own vec_id, and none of another length. Of rows with the same vec_id,
    that with the smallest vector counts. Rows with a null are left out.
    """

    def distinct(df: DataFrame) -> DataFrame:
        return stored(df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree.of(rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype("f8"))
        return pd.DataFrame({"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]], "tree": [tree.to_bytes()]})

    def search(asked: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked):
            ids, least = asked["vec_id"].to_numpy(), asked["least"].to_numpy("f8")
            for tree in trees["tree"]:
                found, scores = BallTree.from_bytes(tree).search(ids, np.stack(asked["vector"]).astype("f8"), least, k)
                row, place = np.nonzero(scores > -np.inf)
                parts.append(pd.DataFrame({"query_id": ids[row], "vec_id": found[row, place], "score": scores[row, place].astype("i8")}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    vectors, queries = distinct(vectors), distinct(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    sized = vectors.select("vec_id", "vector", F.size("vector").alias("size"), dealt(shards).alias("shard"))
    trees = stored(sized.groupBy("size", "shard").applyInPandas(build, "size int, shard long, tree binary"))
    trees = trees.withColumn("block", F.explode(numbers(blocks)))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("size"), dealt(blocks).alias("block"))
    home = F.pmod("block", F.lit(shards))

    def searched(asked: DataFrame) -> DataFrame:
        keys = ["size", "shard", "block"]
        return asked.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInPandas(search, FOUND)

    near = stored(searched(asked.withColumns({"shard": home, "least": F.lit(float("-inf"))})))
    bound = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
    others = asked.withColumn("shard", F.explode(numbers(shards))).where(F.col("shard") != home)
    others = others.join(bound, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = near.union(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or one of its components isn't a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", whole_numbers("embedding", 64).alias("vector"))
    return top_vectors(rows.where("vec_id % 20 = 0"), rows, 20)
