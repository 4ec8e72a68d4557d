"""Credentials left in texts.

One pass of an Aho-Corasick automaton over a text finds the places where a
credential could start.  Only there is an anchored regular expression tried,
and formats that carry a checksum count only if it agrees.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

# Words that name a credential in an assignment, in any mixture of cases.
ASSIGNED = ("password", "passwd", "secret", "token", "api_key", "apikey")
# Prefixes of tokens that end in six base-62 digits of the CRC-32 of the thirty before them.
CHECKED = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

PATTERNS = {
    "assign": re.compile(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}

SPANS = "array<struct<kind:string,start:int,end:int>>"


def base62_crc(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


# What a match of each kind must also fulfil.
ACCEPTED = {
    "assign": lambda m: len(m[2]) >= 8,
    "access": lambda m: m.end() - m.start() >= 16,
    "hex": lambda m: m.end() - m.start() >= 32,
    "github": lambda m: base62_crc(m[1]) == m[2],
    "npm": lambda m: base62_crc(m[1]) == m[2],
}


@functools.cache
def _automaton():
    import ahocorasick

    words = {"AKIA": "access"} | CHECKED
    for word in ASSIGNED:
        words |= {"".join(c): "assign" for c in itertools.product(*({x, x.upper()} for x in word))}
    # every long hexadecimal run starts with some four of its digits, which are rare in prose
    words |= {"".join(c): "hex" for c in itertools.product("0123456789abcdef", repeat=4)}
    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential, leftmost and non-overlapping within its kind."""
    found, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _automaton().iter(text):
        start = last - length + 1
        if start >= done[kind] and (m := PATTERNS[kind].match(text, start)):
            done[kind] = m.end()
            if ACCEPTED[kind](m):
                found.append((kind, start, m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets) for each row: the spans of its credentials in code points, end exclusive.

    A NULL or empty text has none.  Rows are judged one by one, so repeated
    and NULL ids keep a result each; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, kind)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, secrets {SPANS}")
            .withColumnRenamed("id", id_col))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of credentials by kind, and their places as text and as a digest."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
