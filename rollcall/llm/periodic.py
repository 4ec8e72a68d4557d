"""Stretches of text that repeat a short passage over and over.

A run of period q is found at the scale of its period.  For each octave of
periods, from ``size`` up to twice that, a window of ``size`` words at every
``size``-th word is compared with all windows one period later.  A run holds
at least two such windows in a row, and only their outer ends need a closer
look.  Long texts are cut into overlapping tiles, longer ones for longer
periods, which are solved on their own; the pieces of a run are then brought
together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.hashing import EXACT, blocks, mix, word_hashes
from rollcall.llm.stored import counted, stored

# A run covers its period this many times, and at least so many words.
TIMES, LEAST = 4, 6
# Texts with more bytes than this are cut into tiles of about so many words.
LONG, TILE = 1 << 16, 1 << 13

_STEP = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _equal_back(words: np.ndarray, at: int, period: int, most: int) -> int:
    """How many words just before ``at`` equal those one period later, up to ``most``."""
    low = max(0, at - most)
    differs = np.flatnonzero(words[low:at] != words[low + period: at + period])
    return at - low - (differs[-1] + 1 if len(differs) else 0)


def _equal_on(words: np.ndarray, at: int, period: int, most: int) -> int:
    """How many words from ``at`` on equal those one period later, up to ``most``."""
    high = min(len(words) - period, at + most)
    differs = np.flatnonzero(words[at:high] != words[at + period: high + period])
    return int(differs[0]) if len(differs) else max(0, high - at)


def repeats(words: np.ndarray, longest: int, open_ends: set[int] = frozenset()) -> list[tuple[int, int, int]]:
    """(period, first, end) where every word from ``first`` to ``end`` equals the one a period later.

    Stretches that make a run are listed, and those that touch a position of
    ``open_ends``, beyond which the text goes on.  ``longest`` is the length of
    the longest text in ``words``.  A run is listed by its smallest period, and
    sometimes by a multiple as well.
    """
    found: list[tuple[int, int, int]] = []
    window, size = words, 1
    while TIMES * size <= longest or (open_ends and 2 * size <= longest):
        # a window that lies in a run of a smaller period, together with the next ones, has nothing new to show
        covered = np.zeros(len(words) // size + 1, np.int64)
        for period, first, end in found:
            a, b = -(-first // size), (end + period - 2 * size) // size + 1
            if b > a:
                covered[a:b] = np.maximum(covered[a:b], end + period)
        later = np.arange(size, len(window))
        block = later // size - 1
        same = np.flatnonzero(window[size:] == window[block * size])
        same = same[covered[block[same]] < later[same] + size]
        begin, period = block[same] * size, later[same] - block[same] * size
        order = np.lexsort((begin, period))
        begin, period = begin[order], period[order]
        joined = (period[1:] == period[:-1]) & (begin[1:] == begin[:-1] + size)
        heads = np.flatnonzero(np.concatenate(([True], ~joined))[: len(begin)])
        tails = np.append(heads[1:], len(begin)) - 1 if len(heads) else heads
        for q, first, end in zip(period[heads].tolist(), begin[heads].tolist(), (begin[tails] + size).tolist()):
            enough = max(LEAST, TIMES * q) - q
            if end - first + 2 * (size - 1) < enough and not open_ends:
                continue
            first -= _equal_back(words, first, q, size)
            end += _equal_on(words, end, q, size)
            if end - first >= enough or first in open_ends or end + q in open_ends:
                found.append((q, first, end))
        window = mix(window[:-size] * _STEP + window[size:]) if len(window) > size else window[:0]
        size *= 2
    return found


def _tiles(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """(least period, period above the last, first word, end) of each tile of a long text.

    A tile overlaps the next by four times its octave's shortest period, so
    what it sees of a run meets what the next one sees.
    """
    low, high = 1, max(2, tile // 4)
    while low <= n // TIMES:
        stride = max(tile, 4 * high)
        for first in range(0, max(1, n - 2 * high), stride):
            yield low, high, first, min(n, first + stride + 2 * high)
        low, high = high, 2 * high


def _cut(long_texts: DataFrame, tile: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = batch["text"][i].as_py().encode().split()
                for low, high, first, end in _tiles(len(words), tile):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].slice(i, 1), batch["mark"].slice(i, 1), pa.array([b" ".join(words[first:end]).decode()]),
                         *(pa.array([x], pa.int64()) for x in (low, high, first)), pa.array([end == len(words)])], columns)

    schema = long_texts.schema["id"].dataType.simpleString()
    columns = ["id", "mark", "text", "low", "high", "first", "last"]
    return long_texts.mapInArrow(run, f"id {schema}, mark bigint, text string, low bigint, high bigint, first bigint, last boolean")


def _pieces(tiles: DataFrame) -> DataFrame:
    """(id, mark, period, first, end) of each stretch of a tile whose words equal those one period later."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"].to_pylist()]
            low, high, at = (batch[c].to_numpy() for c in ("low", "high", "first"))
            whole = batch["last"].to_numpy(zero_copy_only=False) & (at == 0)
            # tiles of long texts have open ends, so each is solved alone
            spans = [(a, b) for a, b in blocks(texts)] if whole.all() else [(i, i + 1) for i in range(len(texts))]
            rows = []
            for a, b in spans:
                words, bounds = word_hashes(texts[a:b], codes=EXACT)
                # a word of its own after each text keeps repeats from crossing over
                marks = mix(np.arange(1, b - a + 1, dtype=np.uint64) * _STEP)
                joined = np.insert(words, bounds[1:], marks)
                starts = bounds[:-1] + np.arange(b - a)
                open_ends = set()
                if not whole[a]:
                    open_ends = ({0} if at[a] else set()) | (set() if batch["last"][a].as_py() else {len(words)})
                for period, first, end in repeats(joined, int(np.diff(bounds).max()), open_ends):
                    i = a + int(np.searchsorted(starts, first, "right")) - 1
                    if low[i] <= period < high[i]:
                        shift = int(at[i] - starts[i - a])
                        rows.append((i, period, first + shift, end + shift))
            at_row, *values = zip(*rows) if rows else [()] * 4
            taken = pa.array(at_row, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"].take(taken), batch["mark"].take(taken), *(pa.array(v, pa.int64()) for v in values)],
                                             ["id", "mark", "period", "first", "end"])

    kind = tiles.schema["id"].dataType.simpleString()
    return tiles.mapInArrow(run, f"id {kind}, mark bigint, period bigint, first bigint, end bigint")


def find_runs(rows: DataFrame, long_text: int = LONG, tile: int = TILE) -> DataFrame:
    """(id, mark, runs) of every row of (id, mark, text) that has runs; ``mark`` tells rows with one id apart."""
    size = F.octet_length("text")
    whole = rows.filter(size <= long_text).select(
        "id", "mark", "text", F.lit(1).cast("long").alias("low"), F.lit(1 << 62).alias("high"),
        F.lit(0).cast("long").alias("first"), F.lit(True).alias("last"))
    cut = _cut(rows.filter(size > long_text), tile)
    # a long text's tiles are dealt over all tasks
    pieces = _pieces(whole).unionByName(_pieces(cut.repartition("id", "mark", "low", "first")))

    before = Window.partitionBy("id", "mark", "period").orderBy("first", "end")
    apart = F.col("first") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("part", F.sum("new").over(before))
    joined = numbered.groupBy("id", "mark", "period", "part").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    runs = joined.withColumn("length", length).filter(F.col("length") >= F.greatest(F.lit(LEAST), TIMES * F.col("period")))
    runs = runs.groupBy("id", "mark", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("id", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def _without_repeats(text: str | None, runs: list[dict] | None) -> str:
    words = (text or "").encode().split()
    if runs:
        # +1 where a run's repeats begin, -1 where they end
        edges = np.zeros(len(words) + 1, np.int64)
        for r in runs:
            edges[r["start"] + r["period"]] += 1
            edges[r["start"] + r["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_text: int = LONG, tile: int = TILE) -> DataFrame:
    """(id, runs, collapsed) for each row: its periodic runs, and its words with every run cut to one period.

    Words are what stands between ASCII white space, numbered from 0.  A run
    is a stretch whose words equal those ``period`` words on, for its smallest
    period; it covers that four times and six words at least, and cannot be
    extended.  ``collapsed`` joins the words left by single spaces.

    NULL and empty texts have no words and no runs.  Rows are judged one by
    one, so repeated and NULL ids keep a result each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    runs = stored(find_runs(rows.filter("text IS NOT NULL"), long_text, tile), "runs")
    found = counted(runs.withColumnsRenamed({"id": "_id", "mark": "_mark"}), weight=1 + F.size("runs"))
    joined = rows.join(found, rows["id"].eqNullSafe(found["_id"]) & (rows["mark"] == found["_mark"]), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without_repeats(t.as_py(), r.as_py()) for t, r in zip(batch["text"], batch["runs"])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["runs"], pa.array(texts, pa.string())], ["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    out = joined.select("id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return out.mapInArrow(run, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def most_repeated(runs: Column) -> Column:
    """The run with the most repetitions; of equal ones the first, then the one with the shortest period."""
    def order(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return (F.when(more != 0, -F.sign(more)).when(a["start"] != b["start"], F.sign(a["start"] - b["start"]))
                .otherwise(F.sign(a["period"] - b["period"]))).cast("int")
    return F.get(F.array_sort(runs, order), 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = most_repeated(F.col("runs"))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("(1000 * top.length) div top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
