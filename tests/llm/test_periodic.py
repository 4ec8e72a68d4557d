"""Periodic runs against a plain search over all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import periodic


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every place."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                best.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def texts(seed: int) -> list[str]:
    r = random.Random(seed)
    out = []
    for _ in range(60):
        words = [r.choice("abc") for _ in range(r.randrange(0, 120))]
        for _ in range(r.randrange(3)):
            passage = [r.choice("abcdefgh") for _ in range(r.randrange(1, 20))]
            at = r.randrange(len(words) + 1)
            words[at:at] = (passage * 9)[: r.randrange(1, 9 * len(passage))]
        out.append(r.choice([" ", "\n", " \t"]).join(words))
    return out + ["a " * 300, "a b " * 200 + "a", ("a " * 20 + "x ") * 9, " ", "", "one", ("a " * 40 + "x ") + "a " * 39]


@pytest.mark.parametrize("long_text, tile", [(1 << 16, 1 << 13), (40, 16), (0, 8)])
def test_runs_equal_a_plain_search(spark, long_text, tile):
    cases = texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic.collapse_runs(docs, long_text=long_text, tile=tile).collect()}
    assert len(found) == len(cases)
    for i, text in enumerate(cases):
        words = text.split()
        want = plain_runs(words)
        assert [tuple(x) for x in found[i].runs] == want, text
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in want)]
        assert found[i].collapsed == " ".join(kept)


def test_nulls_repeated_ids_and_case(spark):
    rows = [(1, None), (None, "x " * 8), (None, "y z " * 5), (2, "X x " * 3), (2, "w " * 6), (2, "w " * 6), (3, "  " * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = periodic.collapse_runs(docs).select("doc_id", F.expr("transform(runs, r -> array(r.start, r.length, r.period))").alias("runs"), "collapsed")
    got = sorted(((r.doc_id or 0, r.runs, r.collapsed) for r in found.collect()), key=str)
    assert got == sorted([(1, [], ""), (0, [[0, 8, 1]], "x"), (0, [[0, 10, 2]], "y z"), (2, [], "X x X x X x"),
                          (2, [[0, 6, 1]], "w"), (2, [[0, 6, 1]], "w"), (3, [[0, 7, 1]], " ")], key=str)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_the_most_repeated_run_is_compared_exactly(spark):
    runs = [(0, 9, 2), (9, 14, 3), (30, 14, 3), (50, 10, 2), (70, 10, 2)]
    rows = spark.createDataFrame([(runs,), ([],)], f"runs {periodic.RUNS}")
    assert [r[0] and tuple(r[0]) for r in rows.select(periodic.most_repeated(F.col("runs"))).collect()] == [(50, 10, 2), None]


def test_long_repetitive_texts_take_little_time():
    words = np.full(200_001, 7, np.uint64)
    words[100_000] = 8
    assert sorted(periodic.repeats(words, len(words)))[:2] == [(1, 0, 99_999), (1, 100_001, 200_000)]
