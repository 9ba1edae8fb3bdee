"""From raw documents to encoded training text, one stage after another.

Each stage takes (spark, docs, folder), works on everything that the stage
before it kept, and returns the columns of ``docs``; the last returns encoded
documents. Ids are taken as unique: rows that share one stay or go together,
and rows without one are never dropped as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import exact_dedup, language, mixing, pieces, simhash
from salesloom.llm.queries import documents, piece_model
from salesloom.llm.storage import staged


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without any
    letter go. The language found fills in missing labels. Without labelled
    documents all texts with a letter stay, as they are."""
    samples = language.labelled_samples(docs, F.lit(True), fit_rows=40, fit_chars=1_500)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(*docs.columns, language.language_of(F.col("text"), samples)["lang_pred"].alias("_lang_found"))
    return found.where(F.col("_lang_found") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "_lang_found")).drop("_lang_found")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, words=4, radius=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: never, once or twice."""
    plan = mixing.mix_plan(mixing.document_sizes(docs))
    rows = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
    return rows.select(F.explode(F.array_repeat("doc", mixing.copies(F.col("doc.doc_id")))).alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return pieces.encode_documents(docs, piece_model()).select("doc_id", "ids", "decoded")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    gone = staged(dropped.select(F.col("doc_id").alias("gone")).distinct(), "dropped")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
