"""Approximate nearest neighbours by cosine, with learned partitions.

On a bounded sample the neighbour graph is built and cut into parts of equal
size that keep neighbours together. A softmax classifier then learns which part a
vector belongs to. Every vector of the table is filed under its most probable
part; a query visits the most probable parts, and exact cosines of what lies
there, in double precision, give its neighbours.

Parts and the queries that visit them are split into blocks of bounded size, so one part that holds a third of
all vectors, such as copies of one vector, is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordguard.llm.tables import Scratch, hash_share

SAMPLE = 8000  # vectors the parts are learned from
PARTS = 32
VISITS = 24
BLOCK = 20_000


def _balanced_parts(x: np.ndarray, parts: int, near: int = 10, rounds: int = 12) -> np.ndarray:
    """Parts of equal size for unit vectors, so that few edges of their neighbour graph are cut."""
    n = len(x)
    links = np.empty((n, near), np.int64)
    for a in range(0, n, 1000):
        cosine = x[a : a + 1000] @ x.T
        cosine[np.arange(len(cosine)), np.arange(a, a + len(cosine))] = -2
        links[a : a + 1000] = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
    rng = np.random.default_rng(7)
    part = np.argmax(x @ x[rng.choice(n, parts, replace=False)].T, axis=1)
    size = -(-n // parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        for k in range(near):
            votes[np.arange(n), part[links[:, k]]] += 1
            np.add.at(votes, (links[:, k], part), 1)
        votes += 1e-3 * rng.random(votes.shape)
        best = np.sort(votes, axis=1)
        left, new = np.full(parts, size), np.empty(n, np.int64)
        for i in np.argsort(best[:, -2] - best[:, -1]):  # the surest first
            new[i] = np.argmax(np.where(left > 0, votes[i], -1))
            left[new[i]] -= 1
        part = new
    return part


def _softmax(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a linear classifier, by gradient descent with momentum."""
    x = np.column_stack([x, np.ones(len(x))])
    wanted = np.eye(parts)[part]
    w = speed = np.zeros((x.shape[1], parts))
    for _ in range(steps):
        score = np.exp((z := x @ w) - z.max(1, keepdims=True))
        speed = 0.9 * speed - 4.0 * (x.T @ (score / score.sum(1, keepdims=True) - wanted)) / len(x)
        w = w + speed
    return w


def learn_parts(vectors: DataFrame, sample: int, parts: int, seed: int = 9) -> np.ndarray | None:
    """Classifier weights from about ``sample`` rows of ``id``, ``vector``; None if there are too few to divide."""
    share = sample / max(1, vectors.count())
    rows = vectors.where(hash_share(F.col("id"), seed) < share).orderBy("id").toPandas()
    x = np.unique(np.array(rows.vector.tolist(), float), axis=0) if len(rows) else np.zeros((0, 1))
    if len(x) < 20 * parts:
        return None
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return _softmax(x, _balanced_parts(x, parts), parts)


def _nearest(k: int):
    def run(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, x = rows.id.to_numpy(), np.array(rows.vector.tolist(), float)
            length = np.sqrt(np.einsum("ij,ij->i", x, x))
            scaled = x / np.abs(x).max(1, keepdims=True)
            scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
            for query, vector in zip(queries.query_id, queries.query_vector):
                q = np.array(vector, float)
                about = scaled @ (q / np.abs(q).max() / np.linalg.norm(q / np.abs(q).max()))
                about[ids == query] = -2.0
                least = np.partition(about, -k)[-k] if len(about) > k else -1.5
                near = np.flatnonzero(about >= max(least - 1e-9, -1.5))
                dot = np.einsum("ij,j->i", x[near], q)
                score = dot / (length[near] * np.sqrt(np.einsum("i,i->", q, q)))
                score = np.where(np.isfinite(score), score, about[near])
                for i in np.lexsort((ids[near], -score))[:k]:
                    out.append((query, ids[near][i], score[i]))
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    return run


def nearest_neighbours(
    table: DataFrame,
    queries: str,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    sample: int = SAMPLE,
    parts: int = PARTS,
    visits: int = VISITS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), key and ``score`` of the ``k`` nearest found for each query.

    ``queries`` is a condition on ``table`` that picks the query rows; every row
    but the query's own is a candidate, and all of them come if there are fewer
    than ``k``. ``score`` is the cosine of the original vectors, ties go to the
    smaller key. Vectors that are null, empty or zero, or that hold a null or
    non-finite component, take no part, nor do those of another length than
    most. With too few vectors to learn parts from, all of them form one part.
    """
    scratch = Scratch(table, "neighbours")
    own = F.col(vector)
    finite = F.forall(own, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(own, lambda v: v != 0)
    usable = table.select(F.col(key).cast("long").alias("id"), own.cast("array<double>").alias("vector"), F.expr(queries).alias("asks"), finite.alias("ok"))
    usable = scratch.save(usable.where("ok").drop("ok"), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("vector") == F.lit(lengths and lengths.length))
    weights = learn_parts(usable, sample, parts)

    @F.pandas_udf("array<int>")
    def likely_parts(vectors: pd.Series) -> pd.Series:
        if weights is None or not len(vectors):
            return pd.Series([[0]] * len(vectors))
        x = np.array(vectors.tolist(), float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        return pd.Series(list(np.argsort(-(x @ weights[:-1] + weights[-1]), axis=1)[:, :visits].astype(np.int32)))

    filed = scratch.save(usable.withColumn("likely", likely_parts("vector")), "filed")
    rows = filed.select("id", "vector", F.col("likely")[0].alias("part"))
    sizes = rows.groupBy("part").count().select("part", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    rows = rows.join(F.broadcast(sizes), "part").withColumn("block", F.floor(hash_share(F.col("id"), 1) * F.col("blocks")))
    asked = filed.where("asks").select("id", "vector", F.explode("likely").alias("part")).join(F.broadcast(sizes), "part")
    turns = asked.groupBy("part").count().select("part", F.ceil(F.col("count") / BLOCK).alias("turns"))
    asked = asked.join(F.broadcast(turns), "part").withColumn("turn", F.floor(hash_share(F.col("id"), 2) * F.col("turns")))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = asked.select(*[F.col(c).alias(f"query_{c}") for c in ("id", "vector", "part", "block", "turn")])
    rows = rows.join(F.broadcast(turns), "part").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
    rows = rows.select("id", "vector", "part", "block", "turn")
    pairs = asked.groupBy("query_part", "query_block", "query_turn").cogroup(rows.groupBy("part", "block", "turn"))
    found = pairs.applyInPandas(_nearest(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
