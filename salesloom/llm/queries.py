"""Corpus jobs over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import (
    exact_dedup, importance, language, line_frequency, line_runs, mixing, pieces, rule_ensemble, sentence_spans, simhash,
    surrogates, url_filter, whitening,
)
from salesloom.llm.storage import staged


#: Sites and parts of sites that a crawl takes or leaves.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by a checksum of its id. Rows
    without an id belong to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = documents(spark, folder)
    samples = language.labelled_samples(
        docs, ~in_fold(3, 1) & F.col("doc_id").isNotNull(), fit_rows=40, fit_chars=1_500)
    return language.identify_languages(docs, samples).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, folder), words=4, radius=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return pieces.encode_documents(documents(spark, folder), piece_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three folds of four."""
    stats = staged(rule_ensemble.document_statistics(documents(spark, folder)), "text-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = rule_ensemble.fit_rules(stats.join(labels.where(~in_fold(4, 2)), "doc_id"))
    score = model.score()
    return stats.select("doc_id", in_fold(4, 2).alias("held_out"), score.alias("score"),
                        (score >= 0.7).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, whether the quality rules keep it, and its
    text without the lines that its host repeats."""
    return line_frequency.quality_rules(documents(spark, folder))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without sentences that repeat an earlier passage."""
    return sentence_spans.remove_repeated_spans(documents(spark, folder))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates. They follow from
    the secret in SURROGATE_KEY; without one, each run draws a key that nobody learns."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(documents(spark, folder), key)


def documents_without_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of lines that occur earlier."""
    return line_runs.remove_copied_lines(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding. Deviations beyond a
    long, possible from about a billion vectors on, are null."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.resample(documents(spark, folder), benchmark).select(
        "doc_id", "n_features", "weight", "score", "rank")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address rules allow or block every page. URLs that fit none are allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
