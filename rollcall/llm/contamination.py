"""Benchmark items that leaked into training documents, word for word or edited.

Runs of words that are rare enough to be telling lead from documents to
items.  A Smith-Waterman alignment of the passage with the item then says how
much of the item is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.hashing import ALPHANUMERIC, blocks, mix, windows, word_hashes
from rollcall.llm.stored import counted, stored
from rollcall.sources.tables import read_table

# Words in a seed, and how often at most a seed may turn up by chance for each word of text.
SEED_WORDS = 3
CHANCE = 1e-8
# Seeds that an item gets however common its words are.
LEAST_SEEDS = 4
# Share of an item that an alignment must cover to count as a leak.
SIMILARITY = 0.6
# Cost of a word added, left out or replaced, against 1 for a match.
EDIT = 0.5
# Bits of the filter that keeps passages without seeds out of the join: 4 MB at every size.
FILTER_BITS = 25


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of each text."""
    texts = [t.lower().encode() if t else b"" for t in column.to_pylist()]
    for a, b in blocks(texts):
        words, bounds = word_hashes(texts[a:b], ALPHANUMERIC)
        for i in range(b - a):
            yield a + i, words[bounds[i]: bounds[i + 1]]


def _hashed(texts: DataFrame) -> DataFrame:
    """(id, words) of each row of (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.view(np.int64) for _, w in _words(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.list_(pa.int64()))], ["id", "words"])

    return texts.select("id", "text").mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, words array<bigint>")


def _word_shares(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, share) of the words of ``vocabulary`` among all words of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                words = np.concatenate([w for _, w in _words(batch["text"].slice(a, 1000))])
                word, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word bigint, n bigint")
    # a total under its own key lets one pass serve both
    known = vocabulary.withColumn("known", F.lit(True))
    counts = counts.join(counted(known), "word", "left").groupBy(F.when(F.col("known"), F.col("word")).alias("word")).agg(F.sum("n").alias("n"))
    counts = stored(counts, "contamination")
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.filter("word IS NOT NULL").select("word", (F.col("n") / total).alias("share"))


def seeds(items: DataFrame, shares: DataFrame) -> DataFrame:
    """(item, seed) of (id, words): runs of words that chance seldom makes, and at least the rarest few of each item."""
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - SEED_WORDS), lambda i: F.slice("words", i + 1, SEED_WORDS))
    placed = (items.filter(F.size("words") >= SEED_WORDS).select("id", F.posexplode(runs).alias("at", "run"))
              .select("id", "at", "run", F.explode("run").alias("word")))
    unseen = F.lit(1e-12)
    chance = (placed.join(counted(shares), "word", "left").groupBy("id", "at", "run")
              .agg(F.sum(F.log(F.coalesce("share", unseen))).alias("chance")))
    by_item = F.array_sort(F.collect_list(F.struct("chance", "run")))
    listed = chance.groupBy("id").agg(by_item.alias("runs"))
    rare = F.filter("runs", lambda r, i: (r["chance"] <= float(np.log(CHANCE))) | (i < LEAST_SEEDS))
    listed = listed.select("id", F.explode(rare).alias("r")).select("id", "r.run")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["run"].flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, SEED_WORDS)
            hashed = [windows(w, SEED_WORDS)[0] for w in words]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.array(hashed, np.uint64).view(np.int64))], ["item", "seed"])

    kind = items.schema["id"].dataType.simpleString()
    return listed.mapInArrow(run, f"item {kind}, seed bigint").distinct()


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where it ends in the passage."""
    steps = EDIT * np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        reached = np.maximum(row[:-1] + np.where(passage == word, 1.0, -EDIT), row[1:] - EDIT)
        reached = np.maximum(reached, 0.0)
        # words skipped in the passage: a running maximum in which every step costs one edit
        row = np.concatenate(([0.0], np.maximum.accumulate(reached + steps) - steps))
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", similarity: float = SIMILARITY) -> DataFrame:
    """(id, item, similarity, end_word) of each benchmark item found in each document.

    Words are runs of letters and digits in any case.  ``similarity`` is the
    best alignment's score divided by the item's words, so 1 is a full copy.
    Items of fewer than three words, NULL texts and rows without an id match
    nothing; repeated ids and items are reported once, with their best match.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    kind = rows.schema["id"].dataType.simpleString()
    items = stored(_hashed(benchmark.select(F.col(item_col).alias("id"), "text").filter("id IS NOT NULL")), "contamination")
    vocabulary = stored(items.select(F.explode("words").alias("word")).distinct(), "contamination")
    wanted = stored(seeds(items, _word_shares(rows, vocabulary)), "contamination")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0

    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bits = np.zeros(1 << FILTER_BITS, bool)
    for part in wanted.select(slot.alias("slot")).distinct().toLocalIterator():
        bits[part.slot] = True
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(np.packbits(bits))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shipped.value).view(bool)
        for batch in batches:
            found = []
            for row, words in _words(batch["text"]):
                runs = windows(words, SEED_WORDS)
                hits = np.flatnonzero(bits[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                if len(hits):
                    # hits less than an item apart belong to one passage
                    for near in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
                        a, b = max(0, int(near[0]) - longest), int(near[-1]) + longest + SEED_WORDS
                        found.append((batch["id"][row].as_py(), a, words[a:b].view(np.int64), np.unique(runs[near]).view(np.int64)))
            ids, starts, words, runs = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch["id"].type), pa.array(starts, pa.int64()), pa.array(words, pa.list_(pa.int64())),
                 pa.array(runs, pa.list_(pa.int64()))], ["id", "start", "words", "seeds"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage, item = ([np.array(w, np.int64) for w in batch[c].to_pylist()] for c in ("words", "sought"))
            scores = [align(p, i) for p, i in zip(passage, item)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["item"], pa.array([s / len(i) for (s, _), i in zip(scores, item)], pa.float64()),
                 pa.array([a + e for a, (_, e) in zip(batch["start"].to_pylist(), scores)], pa.int64())],
                ["id", "item", "similarity", "end_word"])

    held = stored(rows.mapInArrow(passages, f"id {kind}, start bigint, words array<bigint>, seeds array<bigint>"), "contamination")
    pairs = (held.select("id", "start", F.explode("seeds").alias("seed")).join(counted(wanted), "seed")
             .select("id", "start", "item").distinct())
    candidates = pairs.join(held.drop("seeds"), ["id", "start"]).join(
        counted(items.select(F.col("id").alias("item"), F.col("words").alias("sought"))), "item")
    item_kind = items.schema["id"].dataType.simpleString()
    scored = (candidates.select("id", "item", "start", "words", "sought").repartition("id", "item")
              .mapInArrow(score, f"id {kind}, item {item_kind}, similarity double, end_word bigint"))
    best = scored.filter(F.col("similarity") >= similarity).groupBy("id", "item").agg(F.max(F.struct("similarity", "end_word")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", "best.end_word")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item it contains, with how much of the item is there."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
