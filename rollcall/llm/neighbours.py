"""Nearest neighbours of vectors through balanced posting lists.

Every vector is filed under the nearest centroid, and one at a border under
the next one too, so that it is found from either side.  A search walks a small
graph of the centroids, which every task holds in memory, and reads the lists
whose centroid is not much farther than the nearest one, and as many more as it
takes to hold all the rows asked for.  How much farther is measured: a few
vectors are compared with the whole table, and the bound is set where it would
have found most of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.stored import stored
from rollcall.sources.tables import read_table

# Centroids are fitted on this many vectors, picked by a hash of their ids; all vectors are indexed.
SAMPLE = 32_768
# There are so many lists for each root of the number of vectors, as long as sixteen sampled vectors shape each.
LISTS, MOST_LISTS = 4, SAMPLE // 16
# Lists that a vector is filed in at most, and how much farther than the nearest centroid the others may be.
COPIES, FILED = 2, 1.05
# Share of the true neighbours that searches should find, and vectors that are compared with all others to see what that takes.
GOAL, TRIALS = 0.92, 64
# Centroids that a vector looks at to be filed.
BEAM = 12
# Links of each centroid to near ones and to distant ones.
NEAR_LINKS, FAR_LINKS = 16, 4
# Longer lists are searched in blocks of about this many vectors.
BLOCK = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means in which crowded centroids look farther away, so that lists end up similar in length."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
    burden = np.zeros(lists)
    for _ in range(rounds):
        nearest, closest = np.zeros(len(sample), np.int64), 0.0
        for a in range(0, len(sample), 1024):
            apart = squared_distances(sample[a: a + 1024], centroids)
            nearest[a: a + 1024] = (apart + burden).argmin(1)
            closest += apart.min(1).sum()
        size = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
        burden += 0.02 * closest / len(sample) * (size * lists / len(sample) - 1)
    return centroids


def link_centroids(centroids: np.ndarray) -> np.ndarray:
    """Neighbours of each centroid in the search graph: the nearest, and some at random to cross gaps."""
    rng, n = np.random.default_rng(1), len(centroids)
    order = np.argsort(squared_distances(centroids, centroids), axis=1)[:, : NEAR_LINKS + 1]
    return np.concatenate((order, rng.integers(0, n, (n, FAR_LINKS))), axis=1)


def search_centroids(points: np.ndarray, centroids: np.ndarray, links: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Centroids near each point and their distances, nearest first, by a best-first walk of the graph.

    All points walk at once.  Each keeps the ``beam`` best centroids seen and
    follows the links of the best four not followed yet, until none is left.
    """
    n, rows = len(points), np.arange(len(points))[:, None]
    seen = np.zeros((n, len(centroids)), bool)
    best = np.full((n, beam), -1)
    apart, followed = np.full((n, beam), np.inf), np.ones((n, beam), bool)
    new = np.tile(np.linspace(0, len(centroids) - 1, 8).astype(int), (n, 1))
    while True:
        new = np.sort(new, axis=1)
        fresh = ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        reach = np.where(fresh, np.sqrt(((centroids[new] - points[:, None]) ** 2).sum(2)), np.inf)
        best, apart = np.concatenate((best, new), 1), np.concatenate((apart, reach), 1)
        followed = np.concatenate((followed, ~fresh), 1)
        order = np.argsort(apart, axis=1, kind="stable")[:, :beam]
        best, apart, followed = best[rows, order], apart[rows, order], followed[rows, order]
        if followed.all():
            return best, apart
        next_up = np.argsort(followed, axis=1, kind="stable")[:, :4]
        followed[rows, next_up] = True
        new = links[best[rows, next_up]].reshape(n, -1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lists_to_file(points: np.ndarray, centroids: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, list, home) of each list that a point is filed in; its home is the nearest."""
    lists, apart = search_centroids(points, centroids, links)
    row, at = np.nonzero((apart <= FILED * apart[:, :1]) & np.isfinite(apart) & (np.arange(apart.shape[1]) < COPIES))
    return row, lists[row, at], at == 0


def reach_of_searches(asked: np.ndarray, row: np.ndarray, found: np.ndarray, centroids: np.ndarray, links: np.ndarray) -> tuple[float, int]:
    """How much farther than the nearest centroid a search must read, and how many lists at most.

    ``found`` are the true neighbours of ``asked``, each of the one in its
    ``row``.  Either limit alone may lose half of what the goal leaves out.
    """
    apart = np.sqrt(squared_distances(asked, centroids))
    ratio = apart / np.maximum(apart.min(1), 1e-12)[:, None]
    filed, lists, _ = lists_to_file(found, centroids, links)
    limits = []
    for cost in (ratio, np.argsort(np.argsort(apart, axis=1), axis=1) + 1):
        needed = np.full(len(found), np.inf)
        np.minimum.at(needed, filed, cost[row[filed], lists])
        limits.append(float(np.quantile(needed, (1 + GOAL) / 2, method="higher")) if len(needed) else 1.0)
    return limits[0], int(limits[1])


def lists_to_read(points: np.ndarray, centroids: np.ndarray, links: np.ndarray, homes: np.ndarray, least: int,
                  bound: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) of each list that a search for a point reads.

    ``homes`` counts the vectors nearest to each centroid.  As every vector has
    one home, lists that are home to ``least`` vectors hold as many different
    ones, so each search goes on to farther lists until it has that many.
    """
    lists, apart = search_centroids(points, centroids, links, beam)
    found = np.isfinite(apart)
    held = np.cumsum(np.where(found, homes[lists], 0), axis=1)
    before = np.concatenate((np.zeros((len(points), 1), np.int64), held[:, :-1]), axis=1)
    row, at = np.nonzero(found & ((apart <= bound * apart[:, :1]) | (before < least)))
    rows, read = [row], [lists[row, at]]
    for short in np.flatnonzero(held[:, -1] < least):
        others = np.setdiff1d(np.arange(len(centroids)), lists[short][found[short]])
        others = others[np.argsort(squared_distances(points[short: short + 1], centroids[others])[0], kind="stable")]
        more = others[held[short, -1] + np.cumsum(homes[others]) - homes[others] < least]
        rows.append(np.full(len(more), short))
        read.append(more)
    return np.concatenate(rows), np.concatenate(read)


def _true_neighbours(points: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some vectors, and the ``k`` nearest others of each by comparison with all, after the row of the one they belong to."""
    trials = points.orderBy(F.xxhash64(F.lit(2), "point"), "point").limit(TRIALS).select("point", "vector").toArrow().combine_chunks()
    own, asked = trials["point"].to_numpy(), _matrix(trials["vector"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"])
            apart = squared_distances(asked, vectors)
            apart[own[:, None] == batch["point"].to_numpy()] = np.inf
            near = np.argsort(apart, axis=1)[:, :k]
            row = np.repeat(np.arange(len(own)), near.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(apart[row, near.ravel()]), batch["vector"].take(pa.array(near.ravel()))],
                                             ["row", "apart", "vector"])

    nth = F.row_number().over(Window.partitionBy("row").orderBy("apart"))
    near = points.select("point", "vector").mapInArrow(run, "row bigint, apart double, vector array<double>").filter("apart < double('inf')")
    best = near.withColumn("nth", nth).filter(F.col("nth") <= k).select("row", "vector").toArrow().combine_chunks()
    return asked, best["row"].to_numpy(), _matrix(best["vector"].combine_chunks()).reshape(-1, asked.shape[1])


def _wanted(points: DataFrame, index: tuple, homes: np.ndarray, least: int, reach: tuple[float, int]) -> DataFrame:
    """(list, point, vector): each point under the lists that a search for it reads."""
    shipped = points.sparkSession.sparkContext.broadcast((*index, homes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 512):
                part = batch.slice(a, 512)
                row, lists = lists_to_read(_matrix(part["vector"]), *shipped.value, least, *reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists), part["point"].take(pa.array(row)), part["vector"].take(pa.array(row))], ["list", "point", "vector"])

    return points.select("point", "vector").mapInArrow(run, "list bigint, point bigint, vector array<double>")


def _filed(points: DataFrame, index: tuple) -> DataFrame:
    """(list, home, point, vector): each point under the lists whose centroids are hardly farther than its nearest, its home."""
    shipped = points.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 512):
                part = batch.slice(a, 512)
                row, lists, home = lists_to_file(_matrix(part["vector"]), *shipped.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists), pa.array(home), part["point"].take(pa.array(row)), part["vector"].take(pa.array(row))],
                    ["list", "home", "point", "vector"])

    return points.select("point", "vector").mapInArrow(run, "list bigint, home boolean, point bigint, vector array<double>")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score, compared): the ``k`` nearest rows of each query, without itself.

    ``vectors`` are (vec_id, embedding) and ``queries`` holds some of their
    vec_ids.  ``score`` is the Euclidean distance in double precision; ties go
    to the smaller id.  ``compared`` counts the vectors in the lists that the
    search read.  Vectors that are NULL, zero, or hold NULL or non-finite
    components take no part, and nor do those without an id or of another
    length than most.  Rows that repeat an id and vector count once.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = stored(vectors.filter(F.col("vec_id").isNotNull() & sound).select("vec_id", value.alias("vector")).distinct(), "neighbours")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length.n if length else 0))

    # equal vectors are one point; no query needs more than its k + 1 smallest ids
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("nth", nth).filter(F.col("nth") <= k + 1)
    points = stored(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .select(F.col("ids")[0].alias("point"), "vector", "ids"), "neighbours")
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), "vector")
    asked = stored(asked.join(points.select("vector", "point"), "vector").select("query_id", F.col("point").alias("query")), "neighbours")

    total = points.count()
    sample = points.select("vector").orderBy(F.xxhash64("point"), "point").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"),
                           F.lit(0).cast("long").alias("compared"))
    lists = max(1, min(int(LISTS * total ** 0.5), total // 16, MOST_LISTS))
    centroids = fit_centroids(_matrix(sample), lists)
    index = (centroids, link_centroids(centroids))
    reach = reach_of_searches(*_true_neighbours(points, k), *index)

    filed = stored(_filed(points, index), "neighbours")
    homes = np.zeros(len(centroids), np.int64)
    for r in filed.filter("home").groupBy("list").count().collect():
        homes[r["list"]] = r["count"]
    blocks = filed.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = stored(blocks, "neighbours")
    held = filed.join(F.broadcast(blocks), "list").withColumn("block", F.expr("int(pmod(xxhash64(point), blocks))"))
    wanted = points.join(asked.select(F.col("query").alias("point")).distinct(), "point")
    read = stored(_wanted(wanted, index, homes, k + 1, reach).join(F.broadcast(blocks), "list")
                  .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))), "neighbours")

    def best(held: pa.Table, asked: pa.Table) -> pa.Table:
        queries, found, scores = [], [], []
        if len(held) and len(asked):
            ids, vectors = held["point"].to_numpy(), _matrix(held["vector"].combine_chunks())
            for query, vector in zip(asked["point"].to_pylist(), _matrix(asked["vector"].combine_chunks())):
                apart = np.sqrt(((vectors - vector) ** 2).sum(1))
                order = np.lexsort((ids, apart))[: k + 1]
                queries.append(np.full(len(order), query))
                found.append(ids[order])
                scores.append(apart[order])
        columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in ((queries, np.int64), (found, np.int64), (scores, np.float64))]
        return pa.table(columns, ["query", "point", "score"])

    near = (held.groupBy("list", "block").cogroup(read.groupBy("list", "block"))
            .applyInArrow(best, "query bigint, point bigint, score double").distinct())
    nth = F.row_number().over(Window.partitionBy("query").orderBy("score", "point"))
    near = near.withColumn("nth", nth).filter(F.col("nth") <= k + 1).join(points.select("point", "ids"), "point")
    work = read.filter("block = 0").groupBy(F.col("point").alias("query")).agg(F.sum("n").alias("compared"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (near.join(asked, "query").join(work, "query").select("query_id", F.explode("ids").alias("vec_id"), "score", "compared").filter("vec_id <> query_id")
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "compared"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
