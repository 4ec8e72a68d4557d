"""Documents with exactly the same text, found through an extendible-hash index.

The index holds every text that seems to occur twice.  Its directory maps the
leading bits of a text's hash to a bucket, and doubles for as long as some
bucket is too full, so every bucket is a range of hashes that one task can
own.  The owner keeps the texts of equal hash bits in a chain and compares
their bytes, then writes the bucket's groups to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.stored import counted, stored
from rollcall.sources.tables import read_table

# Bits of a text's SHA-256 that the index works with; texts that agree in all of them share a chain.
KEY_BITS = 60
# A bucket with more bytes of different texts is split.
BUCKET_BYTES = 32 << 20
# Bytes of different texts that a task holds while it folds copies together before they are sent.
FOLD_BYTES = 32 << 20


def index_key(digest: Column, bits: int = KEY_BITS) -> Column:
    """The leading ``bits`` of a hexadecimal digest."""
    return F.shiftright(F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long"), KEY_BITS - bits)


def build_directory(entries: DataFrame, bits: int, most: int) -> np.ndarray:
    """The bucket of each value of a key's leading bits, for entries of (key, size).

    The driver holds a number for each bucket, and of the entries it gets the
    overfull buckets' names alone.  A bucket in which all keys are equal cannot be
    split; its texts form one chain.
    """
    total = entries.agg(F.sum("size")).first()[0] or 0
    depth = min(bits, max(0, int(total // most).bit_length() - 1))
    directory = np.arange(1 << depth)
    while depth < bits:
        bucket = F.shiftright("key", bits - depth)
        full = (entries.groupBy(bucket.alias("bucket")).agg(F.sum("size").alias("size"), (F.min("key") < F.max("key")).alias("splits"))
                .filter((F.col("size") > most) & F.col("splits")).select("bucket").toArrow()["bucket"].to_numpy())
        if not len(full):
            break
        buckets = directory.max() + 1
        directory = np.repeat(directory, 2)
        directory[2 * full + 1] = np.arange(buckets, buckets + len(full))
        depth += 1
    return directory


def _folded(texts: DataFrame, directory: np.ndarray, bits: int) -> DataFrame:
    """(bucket, key, digest, text, last, copies): the copies that a task meets travel as one entry."""
    shipped = texts.sparkSession.sparkContext.broadcast(directory)
    shift = bits - (len(directory) - 1).bit_length()
    names = ["bucket", "key", "digest", "text", "last", "copies"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0

        def entries() -> pa.RecordBatch:
            rows = [(int(shipped.value[key >> shift]), key, digest, text, last, n) for text, (key, digest, last, n) in held.items()]
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), kind, pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        kind = pa.int64()
        for batch in batches:
            kind = batch["id"].type
            for doc_id, text, digest, key in zip(*(batch[c].to_pylist() for c in ("id", "text", "digest", "key"))):
                entry = held.get(text)
                if entry is None:
                    held[text] = [key, digest, doc_id, 1]
                    size += len(text) + 200
                else:
                    entry[2] = doc_id if entry[2] is None or (doc_id is not None and doc_id > entry[2]) else entry[2]
                    entry[3] += 1
                if size > FOLD_BYTES:
                    yield entries()
                    held, size = {}, 0
        yield entries()

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "digest", "key").mapInArrow(
        run, f"bucket bigint, key bigint, digest string, text string, last {id_type}, copies bigint")


def _owned(entries: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of each different text; a task reads its buckets in order of key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain: list[list] = []  # texts of the key at hand: text, digest, last id, copies
        at = None

        def groups(kind: pa.DataType) -> pa.RecordBatch:
            digests = [link[1] for link in chain]
            if len(set(digests)) < len(digests):
                raise ValueError("two different texts have the same SHA-256")
            columns = (pa.array(digests, pa.string()), pa.array([link[2] for link in chain], kind), pa.array([link[3] for link in chain], pa.int64()))
            return pa.RecordBatch.from_arrays(list(columns), ["digest", "keep_id", "group_size"])

        for batch in batches:
            kind = batch["last"].type
            done = []
            for key, digest, text, last, copies in zip(*(batch[c].to_pylist() for c in ("key", "digest", "text", "last", "copies"))):
                if key != at:
                    done.append(groups(kind))
                    chain, at = [], key
                for link in chain:
                    if link[0] == text:
                        link[2] = max((i for i in (link[2], last) if i is not None), default=None)
                        link[3] += copies
                        break
                else:
                    chain.append([text, digest, last, copies])
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
        if chain:
            yield groups(kind)

    id_type = entries.schema["last"].dataType.simpleString()
    return (entries.repartition("bucket").sortWithinPartitions("bucket", "key")
            .mapInArrow(run, f"digest string, keep_id {id_type}, group_size bigint"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = KEY_BITS,
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for each row.

    Texts are equal if all their bytes are; a NULL text counts as empty.  Of
    equal texts the row with the largest id stays, and one row alone where
    that id repeats.  NULL ids rank below all others.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    rows = stored(texts.select("id", "digest", F.octet_length("text").cast("long").alias("size"), F.monotonically_increasing_id().alias("row")), "copies")
    again = (rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"), F.max(F.struct("id", "row")).alias("top"))
             .filter("n > 1").select("digest", index_key(F.col("digest"), key_bits).alias("key"), "size", F.col("top.row").alias("keep_row")))
    again = stored(again, "copies")
    directory = build_directory(again, key_bits, bucket_bytes)
    suspects = texts.join(counted(again.select("digest", "key")), "digest")
    groups = stored(_owned(_folded(suspects, directory, key_bits)), "copies")
    known = stored(groups.join(again.select("digest", "keep_row"), "digest"), "copies")
    return rows.join(counted(known), "digest", "left").select(
        F.col("id").alias(id_col), F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
