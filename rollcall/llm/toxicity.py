"""Toxic passages, found as stretches of text whose words speak for the toxic class.

Each word and each word stem has a weight: its log-odds between toxic and
clean labelled texts, with a Dirichlet prior, less its uncertainty.  A linear
scan finds all maximal-scoring stretches of a text.  How high the best one
would get by chance in a clean text of that length follows an extreme-value
law, and that calibrates the score, on texts that the weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.hashing import blocks, mix, span_hashes
from rollcall.llm.stored import counted, stored
from rollcall.llm.tokens import LETTER, character_kinds
from rollcall.sources.tables import read_table

# Words are compared as a whole and by their first letters, which inflected forms share.
STEM = 4
# A word that so many clean labelled texts hold and no toxic one is clean, whatever its stem says.
KNOWN = 10
# Scripts that put no spaces between words: there, every letter with the next one counts as a word.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF))
# One in so many labelled texts is kept from the weights, to calibrate scores.
FOLDS = 4
# Words and stems are counted in this many slots at every size of the corpus, so the weights take 4 MB.
SLOT_BITS = 20
# Size of the prior as a share of the labelled words, and standard errors taken off a weight.  There are far more
# different words than stems, so more of them look toxic by chance.
PRIOR = 0.02
DOUBT, WORD_DOUBT = 1.65, 4.0
# What a word that speaks for nothing costs a passage.
STEP = 0.1
# A passage is reported if chance would produce as good a one in fewer than this many clean texts.
SIGNIFICANT = 0.01

PASSAGES = "array<struct<start:int,end:int,score:double>>"


def _words(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(slots, starts, ends) of the words of each text; slots are a row for stems and one for whole words, places are code points."""
    lowered = [low if len(low := t.lower()) == len(t) else "".join(c.lower()[0] for c in t) for t in texts]
    for a, b in blocks(lowered):
        codes = np.frombuffer(" ".join(lowered[a:b] + [""]).encode("utf-32-le"), np.uint32)
        inside = np.concatenate(([False], character_kinds()[codes] == LETTER))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        reach = ends
        alone = np.zeros(len(codes), bool)
        for low, high in UNSPACED:
            alone |= (codes >= low) & (codes <= high)
        alone &= inside[1:]
        if alone.any():
            begins = np.zeros(len(codes) + 1, bool)
            begins[starts] = True
            begins[:-1] |= alone
            begins[1:] |= alone & np.append(inside[2:], False)
            run_ends, starts = ends, np.flatnonzero(begins)
            last = run_ends[np.searchsorted(run_ends, starts, "right")]
            ends = np.minimum(last, np.append(starts[1:], len(codes)))
            reach = np.where(alone[starts], np.minimum(last, starts + 2), ends)
        codes = codes.astype(np.uint64) + np.uint64(1)
        hashes = np.stack((span_hashes(codes, starts, np.minimum(reach, starts + STEM)), mix(span_hashes(codes, starts, reach))))
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        first = 0
        for text in lowered[a:b]:
            i, j = np.searchsorted(starts, (first, first + len(text)))
            yield slots[:, i:j], starts[i:j] - first, ends[i:j] - first
            first += len(text) + 1


def word_counts(labelled: DataFrame) -> np.ndarray:
    """Texts with each stem and word, in rows for clean and toxic, from (text, toxic); equal texts count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(s) for s, _, _ in _words([t or "" for t in batch["text"].to_pylist()])]
            toxic = np.repeat(np.array(batch["toxic"].to_pylist(), np.int64), [len(f) for f in found])
            keys, n = np.unique((toxic << SLOT_BITS) + np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    once = labelled.select("text", "toxic").dropDuplicates(["text"])
    table = once.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 << SLOT_BITS)
    counts[table["key"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(2, -1)


def word_weights(counts: np.ndarray, doubt: float = DOUBT) -> np.ndarray:
    """Cautious log-odds of each slot; slots that do not clearly speak for toxicity cost a step."""
    clean, toxic = counts
    prior = PRIOR * (clean + toxic) + 1e-9
    odds = [np.log((n + prior) / (n.sum() + prior.sum() - n - prior + 1e-9)) for n in (toxic, clean)]
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    weight = odds[0] - odds[1] - doubt * error
    return np.where((weight > 0) & (toxic > 0), weight, -STEP)


def chance_rate(weights: np.ndarray, clean: np.ndarray) -> float:
    """The rate at which the best score of a clean text falls off: the positive root of E[exp(rate * weight)] = 1."""
    share = (clean + 1e-3 * (weights > 0)) / max(1.0, clean.sum())
    low, high = 1e-3, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (low, rate) if share @ np.expm1(rate * weights) > 0 else (rate, high)
    return low


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, last, total) of all maximal-scoring runs, in linear time.

    Only places with a positive score can start or end one, so the scan visits
    those and takes what lies between from a running sum.  Each run links to
    the last one before it that starts lower, so that none is looked at twice.
    """
    after = np.cumsum(scores)
    at = np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum at the end, link
    for place, left, right in zip(at.tolist(), (after[at] - scores[at]).tolist(), after[at].tolist()):
        first, k = place, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            first, _, left, _, link = found[k]
            del found[k:]
            k = link
        found.append((first, place, left, right, k))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def passages(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(id, evidence, passages) of each row of (id, text), by the word counts of labelled texts.

    ``evidence`` is minus the logarithm of how many passages as good as the
    best one chance would make in a clean text of that length, up to a constant.
    """
    weights = word_weights(counts)
    rate = chance_rate(weights, counts[0])
    innocent = (counts[0] >= KNOWN) & (counts[1] == 0)
    whole = np.where(innocent, -np.inf, word_weights(counts, WORD_DOUBT))
    shipped = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), whole.astype(np.float32)))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_stem, by_word = shipped.value
        for batch in batches:
            evidence, listed = [], []
            for slots, starts, ends in _words([t or "" for t in batch["text"].to_pylist()]):
                words = np.log(max(1, len(starts)))
                stem, word = by_stem[slots[0]], by_word[slots[1]]
                found = maximal_segments(np.where(np.isinf(word), -STEP, np.maximum(stem, word)).astype(float))
                evidence.append(rate * max((s for _, _, s in found), default=0.0) - words)
                listed.append([{"start": int(starts[a]), "end": int(ends[b]), "score": s} for a, b, s in found
                               if rate * s - words > -np.log(SIGNIFICANT)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(evidence, pa.float64()), pa.array(listed, spans)],
                                             ["id", "evidence", "passages"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, evidence double, passages {PASSAGES}")


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps with a weak pull to zero; ``n`` weighs the points."""
    design, beta, pull = np.stack([np.ones_like(x), x]), np.zeros(2), 1e-2 * np.eye(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))) @ design.T + pull, design @ (n * (y - p)) - pull @ beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def _points(found: DataFrame) -> list[np.ndarray]:
    """(evidence, class, count) of scored texts whose id is their class; the evidence is in tenths, so there are a few hundred at most."""
    tenths = F.round(F.greatest(F.lit(-20), F.least(F.lit(80), "evidence")), 1)
    table = found.groupBy(tenths.alias("x"), "id").agg(F.count(F.lit(1)).alias("n")).toArrow()
    return [table[c].to_numpy().astype(float) for c in ("x", "id", "n")]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, passages) for each row: how likely it is labelled toxic, and its toxic passages.

    ``labels`` are (id, toxic) with 0 or 1; rows with NULLs teach nothing.
    NULL and empty texts are scored as texts without words.  A fourth of the
    labelled texts calibrates the scores, or all of them where that fourth
    lacks a class.  Without labels of both classes every score is the share of toxic ones, or 0.  Rows are scored
    one by one, so repeated and NULL ids keep a result each; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(text_col), F.lit(FOLDS)).cast("int").alias("fold"))
    known = stored(labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna().distinct(), "toxicity")
    labelled = stored(rows.join(counted(known.withColumnRenamed("id", "_id")), F.col("id") == F.col("_id")).drop("_id"), "toxicity")
    # scores are calibrated on a fold that its weights have not seen; the final weights come from all labelled texts
    most, all_counts = word_counts(labelled.filter("fold <> 0")), word_counts(labelled)
    points = _points(passages(labelled.filter("fold = 0").select(F.col("toxic").alias("id"), "text"), most))
    if len(set(points[1])) < 2:
        points = _points(passages(labelled.select(F.col("toxic").alias("id"), "text"), all_counts))
    x, y, n = points
    found = passages(rows, all_counts)
    if len(set(y)) == 2:
        intercept, slope = fit_logistic(x, y, n)
        score: Column = 1 / (1 + F.exp(-(intercept + slope * F.greatest(F.lit(-20.0), F.least(F.lit(80.0), "evidence")))))
    else:
        score = F.lit(float(y[0]) if len(y) else 0.0)
    return found.select(F.col("id").alias(id_col), score.alias("score"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids is held out from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
