"""Groups of documents that share most of their five-word shingles.

Documents with the same shingles are first folded into one.  SuperMinHash
signatures, cut into bands, then gather the others into families of possible
copies, and within a family every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.hashing import blocks, mix, shingles, word_hashes
from rollcall.llm.stored import counted, stored
from rollcall.operators.graph import connected_components
from rollcall.sources.tables import read_table

WORDS = 5
# Least similarity of linked documents, in hundredths of the union.
SIMILARITY = 75
# 51 bands of 5 registers find a pair at the least similarity but for one in a million.
REGISTERS, BAND = 256, 5
# Elements whose orders of registers are held at a time.
ORDERS = 1 << 16
# Shingles that one comparison holds from each side; larger families are compared part by part.
PART_SHINGLES = 2_000_000


def superminhash(elements: np.ndarray, owner: np.ndarray, sets: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures of ``sets`` sets; ``owner`` says which set each element belongs to.

    An element visits the registers in a random order of its own, shuffled as
    far as it gets, and offers rank ``j`` plus a random fraction at its j-th
    visit, so each register gets small ranks early.  A set is done once no
    later rank could lower any register.
    """
    signature = np.full((sets, registers), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    for a in range(0, len(elements), ORDERS):
        part, sets_of = elements[a: a + ORDERS], owner[a: a + ORDERS]
        first, end = sets_of.min(), sets_of.max() + 1
        order = np.tile(np.arange(registers, dtype=np.min_scalar_type(registers - 1)), (len(part), 1))
        active = np.arange(len(part))
        for j in range(registers):
            drawn = mix(part[active] + np.uint64(j * 0x9E3779B97F4A7C15 % (1 << 64)))
            # the low bits pick one of the registers not visited yet, the high ones are the fraction
            pick = j + ((drawn & np.uint64(0xFFFF)) * np.uint64(registers - j) >> np.uint64(16)).astype(np.int64)
            register = order[active, pick].astype(np.int64)
            order[active, pick] = order[active, j]
            np.minimum.at(flat, sets_of[active] * registers + register, (np.uint64(j) << np.uint64(48)) | (drawn >> np.uint64(16)))
            open_sets = signature[first:end].max(axis=1) >= np.uint64(j + 1) << np.uint64(48)
            active = active[open_sets[sets_of[active] - first]]
            if not len(active):
                break
    return signature


def bands(signature: np.ndarray, width: int = BAND) -> np.ndarray:
    """One key for each run of ``width`` registers, different between bands."""
    count = signature.shape[1] // width
    keys = np.zeros((len(signature), count), np.uint64)
    for i in range(width):
        keys = mix(keys + signature[:, i: count * width: width])
    return mix(keys + np.arange(count, dtype=np.uint64))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def _shingle_sets(texts: list[bytes]) -> Iterator[list[np.ndarray]]:
    for a, b in blocks(texts):
        words, bounds = word_hashes(texts[a:b])
        yield [shingles(words[i:j], WORDS) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64))).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def sketch(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, sum_a, sum_b, bands) of each row of (id, text); the sums tell shingle sets apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in _shingle_sets(_texts(batch)):
                sizes = np.array([len(s) for s in sets], np.int64)
                elements = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), sizes)
                keys = bands(superminhash(elements, owner, len(sets)))
                total = np.concatenate((np.zeros((2, 1), np.uint64), np.cumsum([elements, mix(elements)], axis=1, dtype=np.uint64)), axis=1)
                ends = np.cumsum(sizes)
                sums = (total[:, ends] - total[:, ends - sizes]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(sets)), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]),
                     _lists([k if n else k[:0] for k, n in zip(keys, sizes)])],
                    ["id", "n_shingles", "sum_a", "sum_b", "bands"])
                at += len(sets)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles bigint, sum_a bigint, sum_b bigint, bands array<bigint>")


def linked(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """Number of the first set in each set's group, where groups join sets that are similar enough.

    Each set is compared once with all that are not in its group yet, so a
    group of copies shrinks the work as soon as it is found.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    universe, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(len(universe), np.int32)
    group = np.arange(len(sets))
    rest, flat = np.arange(len(sets)), codes
    while len(rest):
        seed = rest[0]
        rest, flat, queue = rest[1:], flat[sizes[seed]:], [seed]
        while queue and len(rest):
            i = queue.pop()
            own = codes[ends[i] - sizes[i]: ends[i]]
            mark[own] = 1
            shared = np.add.reduceat(mark[flat], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            mark[own] = 0
            near = 100 * shared >= similarity * (sizes[i] + sizes[rest] - shared)
            if near.any():
                group[rest[near]] = seed
                queue.extend(rest[near].tolist())
                flat = flat[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
    return group


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, root) for sorted rows of (family, low, high, id, set): confirmed groups of each comparison."""
    key, ids, sets = None, [], []

    def groups() -> pa.RecordBatch:
        roots = linked(sets) if ids else []
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([ids[r] for r in roots], kind)], ["id", "root"])

    for batch in batches:
        kind = batch.schema.field("id").type
        values = batch["set"].values.to_numpy(zero_copy_only=False)
        bounds = batch["set"].offsets.to_numpy()
        columns = (batch[c].to_pylist() for c in ("family", "low", "high", "id"))
        for n, (family, low, high, i) in enumerate(zip(*columns)):
            if (family, low, high) != key:
                if ids:
                    yield groups()
                key, ids, sets = (family, low, high), [], []
            ids.append(i)
            sets.append(values[bounds[n]: bounds[n + 1]].copy())
    if ids:
        yield groups()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row.

    Words are what white space separates, with A-Z read as a-z.  A text of
    fewer than five words is one shingle; one without words has none and is
    linked with nothing.  ``component_id`` is the least id that links lead to,
    and only that document is kept.  Rows that repeat an id are taken for one
    document.  A NULL id belongs to the group of its exact copies and is kept
    if they all have none.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = stored(sketch(rows), "near-duplicates")
    same = ["n_shingles", "sum_a", "sum_b"]
    worded = sketches.filter("n_shingles > 0")
    copies = stored(worded.groupBy(*same).agg(F.min("id").alias("first")), "near-duplicates")

    firsts = worded.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    keyed = firsts.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    candidates = keyed.join(shared, "band").filter("id <> head").select("id", "head").distinct()
    families = connected_components(candidates, "id", "head")

    sized = families.withColumnRenamed("node", "id").join(copies.select(F.col("first").alias("id"), "n_shingles"), "id")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    members = stored(sized.join(parts, "component").select(
        "id", F.col("component").alias("family"), F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "parts"),
        "near-duplicates")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in _shingle_sets(_texts(batch)):
                part = batch.slice(at, len(found))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("id", "family", "part", "parts")), _lists(found)],
                                                 ["id", "family", "part", "parts", "set"])
                at += len(found)

    texts = rows.join(counted(members), "id").select("id", "family", "part", "parts", "text")
    compared = (texts.mapInArrow(sets, f"id {kind}, family {kind}, part int, parts int, `set` array<bigint>")
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "set"))
    confirmed = (compared.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
                 .mapInArrow(_confirm, f"id {kind}, root {kind}"))
    groups = connected_components(confirmed.filter("id <> root"), "id", "root")

    placed = copies.join(groups.withColumnRenamed("node", "first"), "first", "left")
    placed = placed.select(*same, F.coalesce("component", "first").alias("component"))
    group = F.coalesce("component", "id")
    return (sketches.drop("bands").join(placed, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
