"""Lines that repeat earlier ones, exactly or but for one word.

Every line is compared with all others through its deletion neighbourhood:
two lines within one word of each other become equal when the right word is
left out of each.  Lines are ordered by document id and line number, and the
earliest stays.  All of it runs as Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.stored import counted, stored
from rollcall.sources.tables import read_table

# White space that may stand around a line or between its words.
SPACES = " \t\r\x0b\x0c\xa0\u3000"
# From this length on, a line one word away from an earlier one repeats it.
NEAR_WORDS = 8

_MASK = (1 << 62) - 1


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(SPACES))


def _words(line: Column) -> Column:
    return F.split(_bare(line), f"[{SPACES}]+")


def _lines(docs: DataFrame) -> DataFrame:
    """(place, line) of (id, mark, text); a place is id, mark and the line's number from 0."""
    numbered = docs.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("no", "line"))
    return numbered.select(F.struct("id", "mark", "no").alias("place"), "line")


def _keys(lines: DataFrame) -> DataFrame:
    """(place, key, left_out) of (place, hashes): each line whole, and with each of its words left out.

    A key adds up word hashes, so all keys of a line cost one pass.  It ignores
    the order of words, which the comparison of candidates settles.
    """
    total = F.aggregate("hashes", F.lit(0).cast("long"), lambda a, h: (a + h).bitwiseAND(_MASK))
    summed = lines.select("place", total.alias("total"), "hashes")
    without = (summed.select("place", "total", F.posexplode("hashes").alias("left_out", "hash"))
               .select("place", (F.col("total") - F.col("hash")).bitwiseAND(_MASK).alias("key"), "left_out"))
    return without.unionByName(summed.select("place", F.col("total").alias("key"), F.lit(-1).alias("left_out")))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word added, left out or replaced."""
    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(id, mark, no) of every line of (id, mark, text) that an earlier one makes redundant."""
    words = _words(F.col("line"))
    ends = F.when(F.size("words") >= NEAR_WORDS, F.array(
        F.xxhash64(F.lit("head"), F.slice("words", 1, NEAR_WORDS // 2)),
        F.xxhash64(F.lit("tail"), F.slice("words", -(NEAR_WORDS // 2), NEAR_WORDS // 2))))
    # two hashes with different seeds make 128 bits, enough to tell all lines of a corpus apart
    lines = (_lines(docs).withColumn("line", _bare(F.col("line"))).filter("line <> ''").withColumn("words", words)
             .select("place", F.xxhash64("line").alias("line"), F.xxhash64(F.lit(1), "line").alias("line2"), ends.alias("ends")))
    lines = stored(lines, "lines")
    first = stored(lines.groupBy("line", "line2").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"),
                                             F.max(F.element_at("ends", 1)).alias("head"), F.max(F.element_at("ends", 2)).alias("tail")), "lines")
    copies = first.filter("n > 1").select("line", "line2", F.col("place").alias("earliest"))
    exact = lines.join(counted(copies), ["line", "line2"]).filter("place > earliest").select("place")

    # one changed word leaves the first or the last few words as they were, so only lines that share those can be near
    halves = first.filter("head IS NOT NULL").select("line", "place", F.explode(F.array("head", "tail")).alias("half"))
    shared = stored(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half"), "lines")
    suspects = stored(halves.join(counted(shared), "half", "left_semi").select("place").distinct(), "lines")
    texts = (_lines(docs).join(counted(suspects), "place", "left_semi")
             .select("place", words.alias("words")))
    hashes = F.transform("words", lambda w: F.xxhash64(w).bitwiseAND(_MASK))
    texts = stored(texts.withColumn("hashes", hashes), "lines")
    keyed = _keys(texts)
    meeting = keyed.groupBy("key").agg(F.min("place").alias("a"), F.max("place").alias("b")).filter("a <> b").select("key")
    keyed = stored(keyed.join(counted(stored(meeting, "lines")), "key", "left_semi"), "lines")
    whole = keyed.filter("left_out < 0").select("key", F.col("place").alias("other"))
    shorter = keyed.filter("left_out >= 0").join(whole, "key").select("place", "other")
    heads = keyed.groupBy("key", "left_out").agg(F.min("place").alias("other"))
    replaced = keyed.join(heads, ["key", "left_out"]).select("place", "other")
    pairs = (shorter.unionByName(replaced).filter("place <> other")
             .select(F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other")).distinct())
    near = (pairs.join(texts.drop("hashes"), "place").join(texts.select(F.col("place").alias("other"), F.col("words").alias("earlier")), "other")
            .filter(_one_word_apart(F.col("words"), F.col("earlier"))).select("place"))
    return exact.unionByName(near).distinct().select("place.*")


def _kept(parts: Column, dropped: Column) -> Column:
    """``parts`` without those whose numbers are in the sorted array ``dropped``, in one pass over both."""
    def between(both: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), both["dropped"], F.array(F.size(both["parts"])))
        # slices between one dropped line and the next
        return F.flatten(F.transform(F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1).alias("a"), F.slice(edges, 2, F.size(edges) - 1).alias("b")),
                                     lambda e: F.slice(both["parts"], e["a"] + 2, e["b"] - e["a"] - 1)))
    # the lambda binds the lines, which would else be split anew for each slice
    return F.flatten(F.transform(F.array(F.struct(parts.alias("parts"), dropped.alias("dropped"))), between))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines, plus n_lines and n_dropped.

    A line goes if an earlier one is equal up to white space around it, or,
    from eight words on, if an earlier one differs by one word.  Blank lines
    stay.  Every row and column stays; a text may become
    empty.  NULL texts stay NULL with no lines.  Different texts with one id, or
    none, are documents of their own; rows equal in both are one document and
    keep the same lines.  Columns named n_lines or n_dropped are replaced.
    """
    key = {"_id": F.col(id_col), "_mark": F.xxhash64(text_col)}
    rows = docs.select(key["_id"].alias("id"), key["_mark"].alias("mark"), F.col(text_col).alias("text"))
    dropped = repeated_lines(rows).groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(F.sort_array(F.collect_set("no")).alias("_drop"))
    dropped = stored(dropped, "lines")
    joined = docs.join(counted(dropped, weight=1 + F.size("_drop")), key["_id"].eqNullSafe(dropped["_id"]) & (key["_mark"] == dropped["_mark"]), "left")
    parts = F.split(text_col, "\n")
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(parts), F.lit(0)).cast("long"), "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long"),
        text_col: F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(F.array_join(_kept(parts, F.col("_drop")), "\n"))}
    ).drop("_drop", "_id", "_mark")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
