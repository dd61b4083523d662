"""Nearest vectors by inner product, chosen by randomly rotated one-bit codes.

A vector's direction is turned by a random rotation and only the signs of the result
are kept, packed into bits.  Together with two numbers, the vector's norm and how well
its signs fit it, they give an unbiased estimate of any inner product and a bound on the
estimate's error, which a random rotation exceeds only rarely.  A query estimates its
product with every vector and computes it in full only where estimate and bound reach
its k-th best so far.

The index holds every vector and its code, and is written once.  Queries are searched in
blocks against all of it; only one block at a time is on the driver and in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawstar.session import materialize

QUERY_BLOCK = 8192  # queries searched at once
CODE_BITS = 4  # bits for each component of a vector; more of them estimate better
TRUST = 2.5  # deviations by which an estimate may be wrong
PAIRS = 1 << 22  # estimates held at once, which bounds memory


@cache
def rotation(size: int, seed: int) -> np.ndarray:
    """The rows of a random rotation that vectors of so many components use."""
    width = -(-size * CODE_BITS // 64) * 64
    turned, corner = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))
    return (turned * np.sign(np.diag(corner))).T.astype(np.float32)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and norms; scaling first keeps squares of large components finite."""
    scale = np.abs(vectors).max(axis=1)
    scaled = vectors / scale[:, None]
    length = np.sqrt((scaled**2).sum(axis=1))
    return (scaled / length[:, None]).astype(np.float32), scale * length


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, norms, and the inner product of each direction with its own code."""
    units, norms = _directions(vectors)
    turned = units @ rotation(vectors.shape[1], seed)
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


class NearestSoFar:
    """The k nearest vectors so far of each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        units, self.norms = _directions(vectors)
        self._turned = units @ rotation(vectors.shape[1], seed)
        self._least = np.full(len(ids), -np.inf)  # the k-th best product, for a query of norm 1
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def offer(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, norms: np.ndarray, fits: np.ndarray) -> None:
        step = max(1, PAIRS // len(self.ids))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            self._offer(ids[part], vectors[part], codes[part], norms[part], fits[part])

    def _offer(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, norms: np.ndarray, fits: np.ndarray) -> None:
        width = self._turned.shape[1]
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        estimate = self._turned @ (signs * (norms / fits / np.sqrt(width)).astype(np.float32)[:, None]).T
        error = (TRUST * norms * np.sqrt(np.maximum(0, 1 - fits**2)) / fits / np.sqrt(width - 1) + 1e-6 * norms).astype(np.float32)
        least = self._least
        if len(ids) > self.k and np.isinf(least).any():
            # k products are at least as large as the k-th largest lower bound
            low = np.where(self.ids[:, None] == ids[None, :], -np.inf, estimate - error)
            least = np.maximum(least, np.partition(low, -self.k, axis=1)[:, -self.k])
        estimate += error
        query, row = np.nonzero(~(estimate < least.astype(np.float32)[:, None]))
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        score = np.concatenate([np.einsum("ij,ij->i", self.vectors[query[i : i + PAIRS // 16]], vectors[row[i : i + PAIRS // 16]]) for i in range(0, len(query), PAIRS // 16)] or [np.zeros(0)])
        self._keep_best(np.append(self.query, query), np.append(self.found, ids[row]), np.append(self.score, score))

    def _keep_best(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[place < self.k]
        last = place == self.k - 1
        self.query, self.found, self.score = query[place < self.k], found[best], score[best]
        # a little lower, since it is compared with sums of single precision
        worst = score[order[last]] / self.norms[query[last]]
        self._least[query[last]] = worst - 1e-6 * np.abs(worst)


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def build_index(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """``vec_id``, ``size`` (components), ``vector`` (doubles as bytes), ``code``, ``norm``
    and ``fit`` of every usable vector.  Vectors that are NULL, empty, zero or hold NULL or
    non-finite components are left out."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                some = batch.take(pa.array(rows))
                values = some["vector"].flatten().to_numpy().reshape(-1, size)
                codes, norms, fits = encode(values, seed)
                packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (values, codes)]
                columns = [some["vec_id"], pa.array(np.full(len(rows), size, np.int32)), *packed, pa.array(norms), pa.array(fits.astype(float))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "size", "vector", "code", "norm", "fit"])

    return materialize(usable.mapInArrow(code, "vec_id long, size int, vector binary, code binary, norm double, fit double"), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors found
    with the largest inner products, ties to the smaller ``vec_id``.

    ``queries`` holds rows of the index; ``seed`` is that of the index.  A vector is never
    matched with its own id or with a vector of another size.  Scores are exact; a match is
    missed only if its estimate is wrong by more than ``TRUST`` deviations.
    """
    spark = index.sparkSession
    wanted = queries.select("vec_id", "size", "vector").dropDuplicates(["vec_id"])
    counts = wanted.groupBy("size").count().collect()
    blocks = {row["size"]: -(-row["count"] // QUERY_BLOCK) for row in counts}
    most = max(blocks.values(), default=1)
    wanted = materialize(wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(most))).repartitionByRange("size", "block"), "queries")
    found = []
    for size, block in ((size, block) for size in blocks for block in range(most)):
        some = wanted.where((F.col("size") == size) & (F.col("block") == block)).toArrow()
        if not some.num_rows:
            continue
        sent = spark.sparkContext.broadcast((some["vec_id"].to_numpy(), _matrix(some["vector"], np.float64, some.num_rows)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = NearestSoFar(*sent.value, k, seed)
            for batch in batches:
                if n := len(batch):
                    best.offer(
                        batch["vec_id"].to_numpy(),
                        _matrix(batch["vector"], np.float64, n),
                        _matrix(batch["code"], np.uint8, n),
                        batch["norm"].to_numpy(),
                        batch["fit"].to_numpy(),
                    )
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[best.query]), pa.array(best.found), pa.array(best.score)], ["query_id", "vec_id", "score"])

        matches = index.where(F.col("size") == size).select("vec_id", "vector", "code", "norm", "fit").mapInArrow(search, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(materialize(ranked.select("query_id", "rank", "vec_id", "score"), "nearest"))
        sent.destroy()
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
