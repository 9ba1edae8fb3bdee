"""Quality rules: text statistics and lines that many documents of a host share.

Everything is built from column expressions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.exact_dedup import SPACES
from salesloom.llm.storage import staged
from salesloom.operators.key_bitmaps import with_possible_members

BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BREAK))


def repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words to rows with columns words and n_words: the words in
    three-word windows that the text has more than once.

    A window's hash and place share one long, so sorting the longs brings equal
    windows side by side in place order.
    """
    rows = rows.withColumn("bits", F.length(F.bin("n_words")))
    rows = rows.withColumn("windows", F.expr("""
        if(n_words < 4, cast(array() as array<bigint>), sort_array(transform(sequence(0, n_words - 3), i ->
            shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i)))"""))
    # Most texts have few or no repeated windows; what follows sees only those.
    rows = rows.withColumn("twins", F.expr("""
        filter(windows, (x, i) -> shiftright(x, bits) = shiftright(get(windows, i - 1), bits)
                               or shiftright(x, bits) = shiftright(get(windows, i + 1), bits))"""))
    covered = F.expr("""
        size(array_distinct(flatten(transform(twins, x ->
            transform(array(0, 1, 2), k -> (x & (shiftleft(1L, bits) - 1)) + k)))))""")
    return rows.withColumn("n_repeat_words", covered.cast("long")).drop("bits", "windows", "twins")


def quality_rules(
    docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5,
    line_docs: int = 20, line_share: float = 0.02, min_left: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
) -> DataFrame:
    """Statistics of every text, whether it passes all rules, and the text without
    its frequent lines.

    One row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, n_frequent_words, kept, text. The base rules fail
    texts with fewer than ``min_words`` words or more than ``max_repeat_share``
    of them in repeated three-word windows.

    A line, compared without case, digits and outer spaces, is frequent on a
    host when at least ``line_docs`` different texts there have it, and more
    than ``line_share`` of the host's texts. Copies of a text count once. A
    document is depleted, and goes, when less than ``min_left`` of its words
    are left without its frequent lines. The statistics are those of the whole
    text. Null texts have no words and become empty; documents without a host
    form one of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), text.alias("text"),
                       words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    without = lambda characters: F.length(F.translate("text", characters, "")).cast("long")
    rows = rows.withColumn("n_words", F.size("words")).withColumn("lines", lines)
    plain = lambda line: F.trim(F.translate(F.lower(line), "0123456789", ""), F.lit(SPACES))
    facts = staged(
        repeated_words(rows).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "host", F.xxhash64("text").alias("copy"),
            F.col("n_words").cast("long").alias("n_words"), without(SPACES).alias("word_chars"),
            (F.length("text") - without(SYMBOLS)).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words", "text",
            F.transform("lines", lambda line: F.struct(
                F.xxhash64(plain(line)).alias("line"), F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))).alias("lines")),
        "line-facts")

    of_lines = facts.select("row", "host", "copy", F.explode("lines").alias("at")).select("row", "host", "copy", "at.*")
    texts = facts.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    shared = (
        of_lines.select("host", "line", "copy").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("having")).where(F.col("having") >= line_docs))
    frequent = staged(
        shared.join(texts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("having") > line_share * F.col("texts")).select(F.col("host").alias("on_host"), F.col("line").alias("shared")),
        "frequent-lines")
    removed = (
        of_lines.join(frequent, (F.col("line") == F.col("shared")) & F.col("host").eqNullSafe(F.col("on_host")), "left_semi")
        .groupBy("row").agg(F.sum("words").alias("n_frequent_words"), F.collect_set("line").alias("gone")))
    removed = staged(removed, "frequent-lines-of-texts")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    left = F.col("n_words") - F.col("n_frequent_words")
    stays = lambda line: (F.trim(line, F.lit(SPACES)) == "") | ~F.array_contains("gone", F.xxhash64(plain(line)))
    cut = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")

    # Only texts that may lose a line are sent to meet what they lose.
    marked = with_possible_members(facts.drop("lines"), removed, ["row"], "may_lose")
    met = marked.where("may_lose").join(removed, "row", "left").withColumn(
        "text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(cut))
    return met.unionByName(marked.where("NOT may_lose"), allowMissingColumns=True).fillna(0, ["n_frequent_words"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "n_frequent_words",
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"), "text")
