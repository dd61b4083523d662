"""Exact k-best inner-product search with bounds from segment statistics.

A vector is cut into segments.  From a segment's mean and deviation follows, by
the Cauchy-Schwarz inequality, the largest inner product two segments can have;
the sum over segments bounds the whole product from above (and so the distance
from below).  One segment gives a coarse bound, more give finer ones.  A pair is
only computed in full while its bound still reaches the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawstar.session import materialize

QUERY_BLOCK = 4096  # queries sent to the tasks at once; more are searched in further blocks
LEVELS = (1, 4, 16)  # segments per vector, coarse to fine
PAIRS = 1 << 17  # pairs handled at once, which bounds memory


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment sqrt(length) * mean and the norm of what deviates from the
    mean; the inner product of two feature rows bounds that of their vectors."""
    parts = np.array_split(np.arange(vectors.shape[1]), min(segments, max(1, vectors.shape[1])))
    means = np.stack([vectors[:, p].mean(axis=1) if len(p) else np.zeros(len(vectors)) for p in parts], axis=1)
    norms = np.stack([np.sqrt(((vectors[:, p] - means[:, [i]]) ** 2).sum(axis=1)) for i, p in enumerate(parts)], axis=1)
    return np.concatenate([means * np.sqrt([len(p) for p in parts]), norms], axis=1)


class BestMatches:
    """The k best candidates so far of each query (all of one dimension)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self._features = [segment_features(vectors, n) for n in LEVELS]
        self._norms = np.sqrt((vectors**2).sum(axis=1))
        self._least = np.full(len(ids), -np.inf)  # the k-th best score
        self.best = pd.DataFrame({"query": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, PAIRS // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            self._offer(ids[start : start + step], vectors[start : start + step])

    def _offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # bounds are floats; allow for their rounding
        slack = 1e-9 * (1 + self._norms[:, None] * np.sqrt((vectors**2).sum(axis=1))[None, :])
        coarse = self._features[0] @ segment_features(vectors, LEVELS[0]).T
        query, row = np.nonzero((coarse + slack >= self._least[:, None]) & (self.ids[:, None] != ids[None, :]))
        for own, segments in zip(self._features[1:], LEVELS[1:]):
            bound = np.einsum("ij,ij->i", own[query], segment_features(vectors, segments)[row])
            keep = bound + slack[query, row] >= self._least[query]
            query, row = query[keep], row[keep]
        score = np.einsum("ij,ij->i", self.vectors[query], vectors[row])
        keep = score >= self._least[query]
        found = pd.DataFrame({"query": query[keep], "vec_id": ids[row[keep]], "score": score[keep]})
        if found.empty:
            return
        ranked = pd.concat([self.best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        place = ranked.groupby("query").cumcount()
        self.best = ranked[place < self.k]
        full = ranked[place == self.k - 1]
        self._least[full["query"].to_numpy(np.int64)] = full["score"].to_numpy()


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    vectors with the largest inner product with each query, ties to the smaller
    ``vec_id``.

    Both inputs have ``vec_id`` and ``vector`` (array of double).  A vector is
    never matched with its own id, or with one of another length; vectors that are
    NULL or hold NULL or non-finite components take no part.  Queries travel to
    the tasks in blocks of about ``QUERY_BLOCK``; a task keeps k rows a query.
    """
    spark = vectors.sparkSession
    vectors = _usable(vectors.select("vec_id", F.col("vector").cast("array<double>")))
    queries = _usable(queries.select("vec_id", F.col("vector").cast("array<double>"))).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast((some["vec_id"].to_numpy(np.int64), list(some["vector"])))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            ids, wanted = sent.value
            by_length = {
                n: BestMatches(ids[at], np.array([wanted[i] for i in at], float).reshape(len(at), n), k)
                for n in {len(v) for v in wanted}
                for at in [np.array([i for i, v in enumerate(wanted) if len(v) == n])]
            }
            for batch in batches:
                lengths = batch["vector"].map(len).to_numpy()
                for n, best in by_length.items():
                    some = batch[lengths == n]
                    if len(some):
                        best.offer(some["vec_id"].to_numpy(np.int64), np.array(list(some["vector"]), float).reshape(len(some), n))
            for best in by_length.values():
                yield best.best.assign(query_id=best.ids[best.best["query"].to_numpy(np.int64)])[["query_id", "vec_id", "score"]]

        # Stored at once, so that only one block of queries is held at a time.
        found.append(materialize(vectors.mapInPandas(search, "query_id long, vec_id long, score double"), "matches"))
        sent.destroy()
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
