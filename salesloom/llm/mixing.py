"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed pseudo-random place, a hash of its id. A source
that may give part of its words gives the documents placed below a threshold.
The threshold is found from histograms: words are summed by source and leading
hash bits, the bucket where the budget runs out is split by the next bits, and
so on. Nothing is sorted and only that one bucket is looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"

#: Leading hash bits that each histogram adds. Together they give 2^36 places,
#: so a bucket of the last one hardly ever holds two documents.
LEVELS = (12, 12, 12)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int
) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in code point order (null last) take the weights in turn. Together
    they get ``share`` times all words, in proportion to weight, but none more
    than ``max_repeats`` times its own; what such a source leaves is shared
    among the others by weight. So a target is the smaller of the source's cap
    and a common level times its weight. The level follows from the sources in
    order of cap over weight: the full ones come first. This step sees one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill_order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fill_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("fills_at"), F.col("level")),
                                     ignorenulls=True).over(fill_order.rowsBetween(
                                         Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def place(doc_id: Column) -> Column:
    """A document's fixed place among 2^36."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - sum(LEVELS))


def copies(doc_id: Column) -> Column:
    """How often the mix takes a document, beside the columns of its source's plan."""
    return (F.col("whole") + F.when(place(doc_id) < F.col("cut"), 1).otherwise(0)).cast("int")


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    return staged(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                    word_count(F.col(text_col)).alias("size"), place(F.col(id_col)).alias("place")),
        "mix-sizes")


def mix_plan(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """One row per source: of (the source), source_size, target, whole (copies
    of every document) and cut (documents placed below it give one more)."""
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(
        source_targets(sizes, weights, share, max_repeats).withColumn("whole", full)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    cuts = _thresholds(sizes, targets)
    return staged(
        targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
            F.col("t.source").alias("of"), "source_size", "target", "whole", "cut"), "mix-plan")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: doc_id, source, size (words), source_size, target
    (words the source should give), copies, taken (size times copies). Whole
    documents are taken, so a source misses its target by at most about half
    the document at its threshold. Null texts have size 0; a null source is a
    source of its own; rows that share an id are taken equally often. The
    result depends on the rows alone, so reruns agree.
    """
    sizes = document_sizes(docs)
    plan = mix_plan(sizes, weights, share, max_repeats)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("doc_id")).alias("copies"),
        (F.col("size") * copies(F.col("doc_id"))).cast("long").alias("taken"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source, cut: documents with a place below cut come nearest to the rest
    of the source's target that whole copies leave."""
    open_buckets = targets.where(F.col("rest") > 0).select(
        F.col("source").alias("of"), F.lit(0).cast("long").alias("within"), F.col("rest").alias("budget"))
    shift = sum(LEVELS)
    for bits in LEVELS:
        inside = F.shiftright("place", shift) == F.col("within")
        shift -= bits
        histogram = (
            sizes.join(open_buckets, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", "budget", F.shiftright("place", shift).alias("within"))
            .agg(F.sum("size").alias("words")))
        up_to = F.sum("words").over(Window.partitionBy("of").orderBy("within"))
        open_buckets = staged(
            histogram.withColumn("up_to", up_to)
            .where(F.col("up_to") >= F.col("budget"))
            .groupBy("of").agg(F.min_by(F.struct(
                "within", "words", (F.col("budget") - F.col("up_to") + F.col("words")).alias("budget")),
                "within").alias("edge"))
            .select("of", "edge.*"), "mix-edges")
    nearer_with = 2 * F.col("budget") >= F.col("words")
    return open_buckets.select(F.col("of").alias("source"),
                               (F.col("within") + F.when(nearer_with, 1).otherwise(0)).alias("cut"))
