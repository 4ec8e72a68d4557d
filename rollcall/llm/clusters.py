"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are rounded down to multiples of a small step.  Beside each lie its
leading coordinates after a PCA rotation, and the length of what those leave
out.  Both together give a lower bound on the distance to every centroid, and
only centroids whose bound is not above the best distance so far are compared
component by component.  The bound saves work and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.stored import stored
from rollcall.sources.tables import read_table

# As many rotated coordinates are stored as it takes to hold this share of the vectors' spread.
EXPLAINED = 0.8
# Relative error that rounding may leave in a bound; a residual near zero keeps half of a double's digits.
SLACK = 1e-6
# Components above this size could overflow a squared distance.
LARGEST = 1 << 20
# Vectors that are compared with all centroids at a time.
BLOCK = 2048

STORED = "vec_id bigint, vector array<bigint>, leading array<double>, residual double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), pa.array(matrix.reshape(-1)))


def _summed(parts: DataFrame) -> dict[int, list]:
    """Sum of the ``row`` arrays of each ``key``, element by element; the keys are few."""
    flat = parts.select("key", F.posexplode("row").alias("at", "x")).groupBy("key", "at").agg(F.sum("x").alias("x"))
    return {r["key"]: [x for _, x in sorted(map(tuple, r["xs"]))]
            for r in flat.groupBy("key").agg(F.collect_list(F.struct("at", "x")).alias("xs")).collect()}


def principal_axes(vectors: DataFrame, components: int, share: float = EXPLAINED) -> np.ndarray:
    """The axes that hold ``share`` of the spread of (vec_id, vector), one a row; each task sends one matrix of moments."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            m = np.hstack((_matrix(batch["vector"]).astype(float), np.ones((len(batch), 1))))
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(range(components + 1), pa.int64()), _lists(total)], ["key", "row"])

    rows = _summed(vectors.select("vector").mapInArrow(moments, "key bigint, row array<double>"))
    total = np.array([rows[i] for i in range(components + 1)])
    mean = total[-1, :-1] / max(1.0, total[-1, -1])
    spread = total[:-1, :-1] / max(1.0, total[-1, -1]) - np.outer(mean, mean)
    along, axes = np.linalg.eigh(spread)
    held = np.cumsum(along[::-1]) / max(along.sum(), 1e-300)
    return axes.T[::-1][: int(np.searchsorted(held, share)) + 1]


def rotate(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each vector, and the length of the rest."""
    head = vectors @ axes.T
    return head, np.sqrt(np.maximum((vectors.astype(float) ** 2).sum(1) - (head ** 2).sum(1), 0))


def nearest_centroids(vectors: np.ndarray, leading: np.ndarray, residual: np.ndarray, centroids: np.ndarray,
                      axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector, its squared distance, and how many were compared in full.

    Of equally near centroids the one with the smallest number wins.
    """
    head, rest = rotate(centroids, axes)
    size, c_size = (leading ** 2).sum(1) + residual ** 2, (head ** 2).sum(1) + rest ** 2
    bound = (leading ** 2).sum(1)[:, None] + (head ** 2).sum(1) - 2 * leading @ head.T + (residual[:, None] - rest) ** 2
    cluster = bound.argmin(1)
    open_ = bound - SLACK * (size[:, None] + c_size)
    best = ((vectors - centroids[cluster]) ** 2).sum(1)
    compared, first = np.ones(len(vectors), np.int32), cluster.copy()
    for c in range(len(centroids)):
        rows = np.flatnonzero((open_[:, c] <= best) & (first != c))
        apart = ((vectors[rows] - centroids[c]) ** 2).sum(1)
        closer = (apart < best[rows]) | ((apart == best[rows]) & (c < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = apart[closer], c
        compared[rows] += 1
    return cluster, best, compared


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    """(rows, vectors, cluster, distance, compared) of each block of stored vectors."""
    for a in range(0, len(batch), BLOCK):
        part = batch.slice(a, BLOCK)
        vectors = _matrix(part["vector"])
        yield part, vectors, *nearest_centroids(vectors, _matrix(part["leading"]), part["residual"].to_numpy(), centroids, axes)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64,
                    scale: int = 64) -> tuple[DataFrame, DataFrame]:
    """Assign each of (vec_id, embedding) to one of ``clusters`` centroids.

    Returns (vec_id, cluster, distance, compared) and (cluster, centroid).  A
    component x counts as floor(scale * x), distances are squared Euclidean
    ones, and ties go to the smaller cluster.  The first centroids are the
    vectors whose ids have the smallest hashes; each round moves a centroid to
    its vectors' mean, rounded down, and leaves it where it has none.

    Vectors that are NULL, of another length, or hold NULL or non-finite
    components take no part.  Rows that repeat an id count each; an empty table
    gives no clusters; other columns are ignored.  A component of a million or
    more raises an error, as distances would overflow.
    """
    spark = vectors.sparkSession
    sound = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < LARGEST, F.floor(x.cast("double") * scale))
                        .otherwise(F.raise_error(F.lit("a component is too large for exact distances")).cast("long")))
    kept = stored(vectors.filter(sound).select("vec_id", whole.alias("vector")), "clusters")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "vec_id", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, components)
    if not first:
        return (kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0 AS compared"),
                kept.selectExpr("0 AS cluster", "vector AS centroid"))
    axes = principal_axes(kept, components)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, rest = rotate(_matrix(batch["vector"]), axes)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], _lists(head), pa.array(rest)],
                                             ["vec_id", "vector", "leading", "residual"])

    rotated = stored(kept.mapInArrow(turn, STORED), "clusters")
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], at: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(at), components + 1), np.int64)
            for batch in batches:
                for _, rows, cluster, _, _ in _assigned(batch, at, axes):
                    np.add.at(total, cluster, np.hstack((rows, np.ones((len(rows), 1), np.int64))))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(at)), pa.int64()), _lists(total)], ["key", "row"])

        total = _summed(rotated.mapInArrow(sums, "key bigint, row array<bigint>"))
        centroids = np.array([[x // total[c][-1] for x in total[c][:-1]] if total[c][-1] else centroids[c].tolist()
                              for c in range(len(centroids))], np.int64)

    def last(batches: Iterator[pa.RecordBatch], at: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, apart, compared in _assigned(batch, at, axes):
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(apart), pa.array(compared)],
                                                 ["vec_id", "cluster", "distance", "compared"])

    found = rotated.mapInArrow(last, "vec_id bigint, cluster int, distance bigint, compared int")
    return found, spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster, how far it lies from the centroid, and how tight its cluster and all of them are."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).first()[0]
    about = inertia.join(centroids, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "compared")
