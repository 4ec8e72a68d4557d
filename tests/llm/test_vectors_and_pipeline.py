"""Vector search against brute force, and the corpus pipeline end to end."""

import os

import numpy as np
import pyarrow as pa

import corpus_pipeline
from rollcall.llm import neighbours
from rollcall.sources.tables import read_table


def test_neighbours_of_small_and_odd_vectors(spark):
    r = np.random.default_rng(1)
    vectors = {i: r.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[0] for i in range(40)}
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, vectors[1]), (904, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = {}
    for x in neighbours.nearest_neighbours(rows, rows.filter("vec_id % 20 = 0 OR vec_id > 899"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    hits = 0
    assert set(got) == {i for i in vectors if i % 20 == 0}
    for q, found in got.items():
        apart = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        apart[q] = np.inf
        want = ids[np.lexsort((ids, apart))[:5]].tolist()
        hits += len({v for v, _ in found} & set(want))
        assert np.allclose([s for _, s in found], [apart[v] for v, _ in found], atol=1e-12)
    assert hits >= 0.9 * 5 * len(got) and [v for v, _ in got[0]] == [300, 301, 302, 303, 304]
    assert neighbours.nearest_neighbours(rows.limit(0), rows).count() == 0


def test_small_tables_and_tight_groups_fill_every_result(spark):
    r = np.random.default_rng(4)
    tight = np.repeat(r.normal(size=(60, 8)), 5, axis=0) + r.normal(size=(300, 8)) * 1e-4
    for matrix in (r.normal(size=(9, 8)), tight):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
        found = neighbours.nearest_neighbours(rows, rows).groupBy("query_id").count().collect()
        assert {x.query_id: x["count"] for x in found} == {i: min(10, len(matrix) - 1) for i in range(len(matrix))}


def test_a_large_table_is_searched_in_a_tenth_of_the_comparisons(spark):
    r = np.random.default_rng(9)
    places = r.normal(size=(50_000, 6)) @ r.normal(size=(6, 24)) + 0.05 * r.normal(size=(50_000, 24))
    table = pa.table({"vec_id": np.arange(len(places)), "embedding": list(places)})
    rows = spark.createDataFrame(table).repartition(8)
    found = neighbours.nearest_neighbours(rows, rows.filter("vec_id % 500 = 0")).toPandas()
    hits = 0
    for q, near in found.groupby("query_id"):
        apart = ((places - places[q]) ** 2).sum(1)
        apart[q] = np.inf
        hits += len({*near.vec_id} & {*np.argpartition(apart, 10)[:10]})
    assert len(found) == 1000 and hits >= 0.9 * len(found) and found.compared.mean() < 0.1 * len(places)


def test_stages_keep_the_columns_and_most_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        after = docs.count()
        assert docs.columns == columns and 0.7 * before <= after <= before, name
        before = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == before
