"""Tokenized documents in files of length-delimited binary records.

A record is framed as: payload length (8 bytes), masked checksum of those
bytes (4), payload, masked checksum of the payload (4), line feed.  A payload
is a flag byte, the document's id (8) and its token ids, each in 2 bytes if
the vocabulary allows and else in 4.  Numbers are little-endian.  Documents
lie in ascending order of id over the files, and an index beside them tells
where each record begins, so that a shuffled reader can go straight to it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tokens import encoder, tokenizer_file
from rollcall.session import run_folder
from rollcall.sources.tables import read_table

# Bytes of text for each file.  A reader holds one whole file in memory, in several copies on its way to Python.
FILE_BYTES = 12 << 20
_WIDE, _NO_ID = 1, 2
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<Bq")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, wide: bool) -> bytes:
    """A record but for the line feed that ends it."""
    flags = wide * _WIDE | (doc_id is None) * _NO_ID
    payload = _KEY.pack(flags, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(data: bytes, at: int) -> tuple[int | None, np.ndarray, int]:
    """Document id and token ids of the record at byte ``at``, and where the next begins."""
    size, check = _HEAD.unpack_from(data, at)
    end = at + _HEAD.size + size
    if masked_crc(data[at: at + 8]) != check or len(data) < end + 5:
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[at + _HEAD.size: end]
    if struct.unpack_from("<I", data, end)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {at}")
    flags, doc_id = _KEY.unpack_from(payload)
    ids = np.frombuffer(payload, "<u4" if flags & _WIDE else "<u2", offset=_KEY.size).astype(np.uint32)
    return None if flags & _NO_ID else doc_id, ids, end + 5


def write_records(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer: str | None = None, end_id: int = 2) -> None:
    """Write records/ and index/ below ``folder``, which must not exist.

    Every text is encoded whole and ends with ``end_id``, so a NULL or empty
    one has one token.  NULL ids come first; rows that repeat an id keep a
    record each.  Other columns are ignored.
    """
    path = tokenizer_file(tokenizer)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    files = rows.agg(F.ceil(F.sum(F.octet_length("text").cast("long")) / FILE_BYTES)).first()[0] or 1
    ordered = rows.repartitionByRange(int(files), "id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        wide = max(encode.vocabulary, end_id + 1) > 1 << 16
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = encode.encode(part["text"].to_pylist())
                frames = [frame(i, np.append(ids, np.uint32(end_id)), wide) for i, ids in zip(part["id"].to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    # the text writer puts out the bytes of a string as they are, and a line feed after each
    ordered.mapInArrow(run, "frame binary").select(F.col("frame").cast("string")).write.text(f"{folder}/records")

    def places(data: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            doc_id, ids, after = read_record(data, at)
            yield doc_id, at, len(ids), zlib.crc32(ids)
            at = after

    # made from the files as they were stored, so a written folder has been read back once
    columns = dict.fromkeys(("doc_id", "position", "n_tokens", "ids_crc32"), pa.int64())
    _from_files(docs.sparkSession, folder, places, columns).write.parquet(f"{folder}/index")


def _from_files(spark: SparkSession, folder: str, parse, columns: dict[str, pa.DataType], wanted: DataFrame | None = None) -> DataFrame:
    """Rows that ``parse`` makes of each record file, after the file's name.

    With ``wanted``, rows of (file, positions), only those files are read and
    ``parse`` gets the positions too.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/records/part-*").select(
        F.substring_index("path", "/", -1).alias("file"), "content")
    if wanted is not None:
        files = files.join(wanted, "file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                extra = [batch[c][i].as_py() for c in batch.schema.names[2:]]
                rows, name = [], batch["file"][i].as_py()
                for row in parse(batch["content"][i].as_py(), *extra):
                    rows.append(row)
                    if len(rows) == 2000:
                        yield _batch(name, rows, columns)
                        rows = []
                yield _batch(name, rows, columns)

    names = {pa.int64(): "bigint", pa.binary(): "binary"}
    return files.mapInArrow(run, "file string, " + ", ".join(f"{c} {names[t]}" for c, t in columns.items()))


def _batch(name: str, rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = list(zip(*rows)) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), *(pa.array(v, t) for v, t in zip(values, columns.values()))],
                                      ["file", *columns])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, file, position) of each record.

    ``start`` counts the tokens of all documents before; the checksum is the
    CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """
    index = spark.read.schema("file string, doc_id bigint, position bigint, n_tokens bigint, ids_crc32 bigint").parquet(f"{folder}/index")
    # tokens before each file come from one row per file; those before a record in it from its own file's rows
    # files are put in order by number: by name, part-100000 would come before part-99999
    number = F.regexp_extract("file", "^part-([0-9]+)", 1).cast("long")
    before = F.coalesce(F.sum("n").over(Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", before.alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("position")) - F.col("n_tokens")
    return index.withColumn("inside", inside).join(files, "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "file", "position")


def read_records(spark: SparkSession, folder: str, places: DataFrame | None = None) -> DataFrame:
    """(doc_id, ids) of all records, or of those at ``places``: rows of (file, position) picked from the index.

    ``ids`` are little-endian unsigned 32-bit.  Damaged records raise an error.
    """
    def records(data: bytes, positions: list[int] | None = None) -> Iterator[tuple]:
        at, k = 0, 0
        while k < len(positions) if positions is not None else at < len(data):
            doc_id, ids, after = read_record(data, at if positions is None else positions[k])
            yield doc_id, ids.tobytes()
            at, k = after, k + 1

    wanted = places.groupBy("file").agg(F.collect_list("position").alias("positions")) if places is not None else None
    return _from_files(spark, folder, records, {"doc_id": pa.int64(), "ids": pa.binary()}, wanted).drop("file")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back where each lies, its size and checksum."""
    folder = run_folder(spark, "token-records")
    write_records(read_table(spark, data_dir, "documents"), folder)
    return read_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
