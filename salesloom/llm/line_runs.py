"""Line deduplication with a suffix array over line ids.

Each document is a sequence of line ids, and every line begins a suffix of it.
Prefix doubling sorts the suffixes by their first 1, 2, 4, ... lines: the rank
by twice as many lines follows from the pair of ranks at a line and at the one
that many lines on. Suffixes of equal rank form an interval of the suffix array
whose common prefix is at least that long.

A run of lines is a copy if it occurs before as a whole. Every copied run that is
long enough is covered by the shortest ones in it that are: those from one of its
lines on and those up to one of its lines. So only these are looked up, by the ranks
at their start and before their end, and doubling stops at the longest of them.

Everything is built from column expressions, so it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.exact_dedup import SPACES
from salesloom.llm.storage import staged
from salesloom.operators.key_bitmaps import with_possible_members


def _full_lines(text: Column) -> Column:
    """Number and trimmed text of every line that isn't blank."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(SPACES)).alias("x")))
    return F.filter(lines, lambda l: l["x"] != "")


def _lines_needed(chars: Column, min_chars: int) -> Column:
    """How many lines, from the first on, hold ``min_chars``; null if all together don't."""
    start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("n"))
    found = F.aggregate(chars, start, lambda so_far, more: F.when(
        so_far["chars"] < min_chars,
        F.struct((so_far["chars"] + more).alias("chars"), (so_far["n"] + 1).alias("n"))).otherwise(so_far))
    return F.when(found["chars"] >= min_chars, found["n"])


def _suffixes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that isn't blank: at, doc, id, doc_id, h, numbers, onward and back.

    ``at`` numbers all lines in the order of doc_id, so a document's lines have
    consecutive numbers; ``doc`` is that of its first one. ``onward`` and ``back``
    are the lines of the shortest run from and up to this line that is long enough.
    ``back`` is null for a line that is so by itself. A document's first row has the
    numbers that its lines have when blank ones count.
    """
    # No line is empty, so min_chars lines are always enough.
    onward = F.transform("chars", lambda own, i: F.when(own >= min_chars, 1).otherwise(
        _lines_needed(F.slice("chars", i + 1, F.lit(min_chars)), min_chars)))
    back = F.transform("chars", lambda own, i: F.when(own < min_chars, _lines_needed(
        F.reverse(F.slice("chars", F.greatest(i + 2 - min_chars, F.lit(1)), F.least(i + 1, F.lit(min_chars)))), min_chars)))
    sequences = (
        docs.select("doc_id", "h", _full_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
        .select("doc_id", "h", F.transform("lines", lambda l: F.xxhash64(l["x"])).alias("ids"),
                F.transform("lines", lambda l: F.length(l["x"])).alias("chars"), F.col("lines.line").alias("numbers"))
        .dropDuplicates(["doc_id", "h"]).sort("doc_id", "h"))
    numbered = staged(
        sequences.select("doc_id", "h", "numbers", F.posexplode(
            F.arrays_zip("ids", onward.alias("onward"), back.alias("back"))).alias("nth", "l"))
        .select(F.monotonically_increasing_id().alias("at"), "doc_id", "h", F.when(F.col("nth") == 0, F.col("numbers")).alias("numbers"),
                "nth", F.col("l.ids").alias("id"), "l.onward", "l.back"), "lines")
    return numbered.withColumn("doc", F.col("at") - F.col("nth"))


def _intervals(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key occurs at several places. The key's place in sorted order
    stands in for it as ``rank``, with its smallest ``at`` as ``first``."""
    names = staged(
        rows.groupBy(*key).agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").drop("last")
        .sort(*key).withColumn("rank", F.monotonically_increasing_id()), "line-intervals")
    repeated = with_possible_members(rows, names, key, "may_repeat").where("may_repeat").drop("may_repeat")
    return repeated.join(names, key).drop(*key)


def copied_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, h and the numbers of the lines to delete, for columns doc_id, h
    (a hash of the text) and text."""
    suffixes = _suffixes(docs, min_chars)
    runs = staged(
        suffixes.select("doc", F.explode(F.array(
            F.struct("at", F.col("onward").alias("size")),
            F.struct((F.col("at") + 1 - F.col("back")).alias("at"), F.col("back").alias("size")))).alias("run"))
        .select("doc", "run.*").where("size > 1"), "line-runs")
    longest = runs.agg(F.max("size")).first()[0] or 1

    ranked = staged(_intervals(suffixes.select("at", "doc", "id", "onward"), ["id"]), "suffix-ranks")
    copies = [ranked.where("onward = 1 AND at > first").select("doc", "at", F.lit(1).alias("size"))]
    length = 1
    while 2 * length <= longest:
        onward = ranked.select((F.col("at") - length).alias("at"), "doc", F.col("rank").alias("next_rank"))
        pairs = ranked.select("at", "doc", F.col("rank").alias("own_rank")).join(onward, ["at", "doc"])
        ranked = staged(_intervals(pairs, ["own_rank", "next_rank"]), "suffix-ranks")
        length *= 2
        # A run is told by the first and the last ``length`` of its lines.
        starts = ranked.select("at", F.col("rank").alias("start_rank"))
        ends = ranked.select(F.col("at").alias("end"), F.col("rank").alias("end_rank"))
        told = (runs.where(F.col("size").between(length, 2 * length - 1)).withColumn("end", F.col("at") + F.col("size") - length)
                .join(starts, "at").join(ends, "end").withColumn("lines", F.col("size")))
        copies.append(_intervals(told, ["lines", "start_rank", "end_rank"]).where("at > first").select("doc", "at", "size"))

    nth = F.explode(F.sequence(F.col("at") - F.col("doc"), F.col("at") - F.col("doc") + F.col("size") - 1))
    gone = reduce(DataFrame.unionAll, copies).select("doc", nth.alias("nth")).groupBy("doc").agg(
        F.collect_set(F.col("nth").cast("int")).alias("places"))
    return suffixes.where("nth = 0").select("doc", "doc_id", "h", "numbers").join(gone, "doc").select(
        "doc_id", "h", F.transform("places", lambda nth: F.get("numbers", nth)).alias("gone"))


def remove_copied_lines(docs: DataFrame, min_chars: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the runs of lines that occur earlier.

    One row per input row: doc_id, n_lines, n_removed, text. A run of one or
    more lines goes when it occurs before as a whole, in a document with a smaller
    id or higher up in the same one, and has at least ``min_chars`` characters.
    Outer spaces don't matter and blank lines are passed over: they neither part a
    run nor go. A null id comes first. Null texts become empty. Rows that share
    id and text are one document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("h"), text.alias("text"))
    found = staged(copied_lines(rows, min_chars), "copied-lines")
    # Only texts that may lose a line are sent to meet what they lose.
    marked = with_possible_members(rows, found, ["doc_id", "h"], "may_lose")
    theirs = found.select(F.col("doc_id").alias("in_doc"), F.col("h").alias("in_h"), "gone")
    met = marked.where("may_lose").select("doc_id", "h", F.split("text", "\n").alias("lines")).join(
        theirs, (F.col("h") == F.col("in_h")) & F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.when(F.col("gone").isNull(), numbers).otherwise(F.array_except(numbers, "gone"))
    return met.select(
        "doc_id", F.size("lines").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("text"),
    ).unionAll(marked.where("NOT may_lose").select("doc_id", F.size(F.split("text", "\n")), F.lit(0), "text"))
