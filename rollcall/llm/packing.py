"""Packing tokenized documents into training sequences of one length.

Each partition keeps a fixed number of open sequences.  A document goes to
the open one that it fits best.  When it fits none, the fullest is topped up
with the document's head and closed.  What stays open at the end of a
partition is laid end to end, and the one part-filled sequence that each
partition then has left is merged with those of its neighbours.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.stored import stored
from rollcall.llm.tokens import encoder, tokenizer_file
from rollcall.sources.tables import read_table

LENGTH = 2048
OPEN = 64
# A gap shorter than this is padded rather than filled with a scrap of a document.
SCRAP = 16
# Partitions whose last, part-filled sequences are merged together.
NEIGHBOURS = 256

COLUMNS = ("sequence_id", "offset", "id", "start", "length", "doc_tokens", "ids", "part_filled")


class Packer:
    """Places pieces of documents; a piece is (id, start, doc_tokens, ids)."""

    def __init__(self, first_id: int, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.free: list[int] = []  # ascending, with the pieces of each open sequence beside it
        self.open: list[list[tuple]] = []
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple], part_filled: bool = False) -> None:
        offset = 0
        for key, start, total, ids in pieces:
            self.rows.append((self.next_id, offset, key, start, len(ids), total, ids.tobytes(), part_filled))
            offset += len(ids)
        self.next_id += 1

    def _put(self, free: int, pieces: list[tuple]) -> None:
        at = bisect.bisect_left(self.free, free)
        self.free.insert(at, free)
        self.open.insert(at, pieces)

    def add(self, key, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self.close([(key, start, total, ids[start: start + self.length])])
            start += self.length
        while start < total:
            rest = total - start
            at = bisect.bisect_left(self.free, rest)
            if at < len(self.free):
                free, pieces = self.free.pop(at), self.open.pop(at)
                pieces.append((key, start, total, ids[start:]))
                if free > rest:
                    self._put(free - rest, pieces)
                else:
                    self.close(pieces)
                return
            if len(self.free) < self.most_open:
                self._put(self.length - rest, [(key, start, total, ids[start:])])
                return
            free, pieces = self.free.pop(0), self.open.pop(0)
            if free >= SCRAP:
                pieces.append((key, start, total, ids[start: start + free]))
                start += free
            self.close(pieces)

    def finish(self) -> None:
        """Lay the open sequences end to end; only the last may stay part-filled."""
        pieces, room = [], self.length
        for key, start, total, ids in (p for pieces in self.open for p in pieces):
            while len(ids):
                pieces.append((key, start, total, ids[:room]))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    self.close(pieces)
                    pieces, room = [], self.length
        if pieces:
            self.close(pieces, part_filled=True)
        self.free, self.open = [], []

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)]
                                          if rows else [pa.array([], t) for t in schema.types], schema=schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   end_id: int = 1, length: int = LENGTH, most_open: int = OPEN) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    Columns: sequence_id, offset (in the sequence, without gaps), the id,
    start (in the document), length, doc_tokens and ids (little-endian
    unsigned 32-bit).  Every document ends with ``end_id``, so a NULL or empty
    text is one token.  Repeated and NULL ids are packed row by row; other
    columns are ignored, and an empty table gives no pieces.
    """
    path = tokenizer_file(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    types = ("bigint", "bigint", id_type, "bigint", "bigint", "bigint", "binary", "boolean")
    ddl = ", ".join(f"`{c}` {t}" for c, t in zip(COLUMNS, types))

    def arrow(id_field: pa.DataType) -> pa.Schema:
        i = pa.int64()
        return pa.schema(list(zip(COLUMNS, (i, i, id_field, i, i, i, pa.binary(), pa.bool_()))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, schema = Packer(TaskContext.get().partitionId() << 32, length, most_open), None
        for batch in batches:
            schema = arrow(batch.schema.types[0])
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = [t or "" for t in part[1].to_pylist()]
                for key, ids in zip(part[0].to_pylist(), encoder(path).encode(texts)):
                    packer.add(key, np.append(ids, np.uint32(end_id)))
                yield packer.take(schema)
        if schema:
            packer.finish()
            yield packer.take(schema)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        schema = arrow(table.schema.field("id").type)
        packer = Packer((1 << 62) + (key[0].as_py() << 32), length, most_open)
        pieces = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        packer.open = [[(p["id"], p["start"], p["doc_tokens"], np.frombuffer(p["ids"], np.uint32))] for p in pieces]
        packer.finish()
        return pa.Table.from_batches([packer.take(schema)])

    placed = stored(rows.mapInArrow(pack, ddl), "packing")
    neighbours = F.shiftright("sequence_id", 32) / NEIGHBOURS
    merged = (placed.filter("part_filled").groupBy(neighbours.cast("long").alias("neighbours"))
              .applyInArrow(merge, ddl))
    return (placed.filter("NOT part_filled").unionByName(merged)
            .select("sequence_id", "offset", F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
