"""Exact copies against a plain grouping by text."""

import hashlib
import random

import pytest

from rollcall.llm import exact_duplicates


@pytest.mark.parametrize("bits, bucket_bytes", [(60, 32 << 20), (60, 64), (3, 64), (0, 1)])
def test_copies_equal_a_plain_grouping(spark, bits, bucket_bytes):
    r = random.Random(3)
    pool = [f"text {i} é" for i in range(60)] + ["", " ", "text 1 é ", "Text 1 é", "x" * 200_000]
    rows = [(i, r.choice(pool), "x") for i in range(300)] + [(1000 + i, "hot", "x") for i in range(150)] + [(2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    found = exact_duplicates.exact_duplicates(docs, key_bits=bits, bucket_bytes=bucket_bytes).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {x.doc_id: tuple(x)[1:] for x in found} == want and len(found) == len(rows)


def test_a_directory_doubles_until_no_bucket_is_too_full(spark):
    keys = [(k, 10) for k in (0, 1, 2, 3, 4, 5, 6, 7, 64, 128, 200, 200, 200, 200)]
    directory = exact_duplicates.build_directory(spark.createDataFrame(keys, "key long, size long"), 8, 20)
    fill = {}
    for k, size in keys:
        fill.setdefault(directory[k >> (8 - (len(directory) - 1).bit_length())], []).append((k, size))
    assert len(directory) == 128
    for held in fill.values():
        assert sum(s for _, s in held) <= 20 or len({k for k, _ in held}) == 1


def test_one_row_of_each_text_stays_for_repeated_and_missing_ids(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (6, "c"), (6, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_duplicates.exact_duplicates(docs)
    assert sorted(tuple(x) for x in found.filter("kept").select(found.text_sha256.substr(1, 2), "group_size").collect()) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:2], n) for t, n in (("a", 3), ("b", 2), ("c", 1), ("d", 1)))
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0
