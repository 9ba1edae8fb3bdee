"""Exact deduplication by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks are sorted and
their places become integer names; then the distinct pairs of neighbouring
names are sorted and named in turn, until each document has one name left.
Different texts never share that name, whatever their hashes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.storage import staged

SPACES = " \t\n\x0b\x0c\r"


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16_384
) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of
    the text without white space). The document with the most characters in
    its original text stays, then the one with the smallest id. Null texts
    count as empty, and empty texts are equal. Rows that share id and text are
    one document; a null id comes before all others.

    Only texts whose 64-bit hash occurs more than once can have a copy, so the
    others get no name and stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n_chars"),
                       F.translate(text, SPACES, "").alias("packed"))
    facts = staged(rows.select("doc_id", "n_chars", F.xxhash64("packed").alias("h"),
                               F.sha2("packed", 256).alias("text_sha256")), "dedup-facts")
    repeated = staged(facts.groupBy("h").count().where("count > 1").select("h"), "dedup-hashes")

    whole = F.expr(f"if(packed = '', array(''), regexp_extract_all(packed, '(?s).{{1,{block_chars}}}', 0))")
    blocks = staged(
        rows.withColumn("h", F.xxhash64("packed")).join(repeated, "h", "left_semi")
        .select("doc_id", "h", "n_chars", F.posexplode(whole).alias("at", "block")), "dedup-blocks")
    # Blocks of repetitive text look small in their files but aren't in memory,
    # so they must not be broadcast.
    named = _with_names(blocks, ["block"], join="merge")
    left = named.agg(F.max("at")).first()[0] or 0
    while True:
        named = named.groupBy("doc_id", "h", F.shiftright("at", 1).alias("at")).agg(
            F.max("n_chars").alias("n_chars"),
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        named = _with_names(staged(named, "dedup-pairs"), ["first", "second"])
        left >>= 1
        if not left:
            break

    named = staged(named.select("doc_id", "h", "n_chars", "name"), "dedup-identities")
    groups = named.groupBy("name").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id")).alias("best"))
    verdicts = named.join(groups, "name").select(
        F.col("doc_id").alias("id"), F.col("h").alias("id_h"), "group_size",
        F.col("best.doc_id").alias("keep_id"))
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return (
        facts.join(verdicts, (F.col("h") == F.col("id_h")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("doc_id", keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def _with_names(df: DataFrame, parts: list[str], join: str | None = None) -> DataFrame:
    """``df`` with the integer name of its parts in their place. Names follow
    the order of the distinct parts, sorted by hash first. ``join`` asks for a
    kind of join."""
    # Ranges of hashes, since ranges of the parts would be chosen from a sample of
    # whole blocks on the driver.
    names = staged(
        df.select(*parts).distinct().withColumn("_h", F.xxhash64(*parts)).repartitionByRange("_h")
        .sortWithinPartitions("_h", *parts).drop("_h").withColumn("name", F.monotonically_increasing_id()), "dedup-names")
    return df.join(names.hint(join) if join else names, parts).drop(*parts)
