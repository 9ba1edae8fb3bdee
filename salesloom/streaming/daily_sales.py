"""Running daily sales per category from the landing stream.

A line counts when its order date parses and it landed before midnight
(UTC) at the start of the eighth day after that date; later lines are
dropped by a stateless filter, so a late line never fails the query. The
streaming aggregation keeps one state row per (order_date, category),
which the calendar and the category list bound, and emits updated rows
each micro-batch. Updates are appended with their batch id to a changelog;
the current result is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom.functions import nan_to_null, parse_order_date
from salesloom.streaming.ingest import read_landing

KEYS = ["order_date", "category"]


def counted_lines(raw: DataFrame, grace_days: int = 7) -> DataFrame:
    """Lines with a valid date that landed within ``grace_days`` days after
    it (before the start of day ``grace_days + 1``)."""
    dated = raw.withColumn("order_date", parse_order_date("order_date"))
    cutoff_micros = F.unix_date(F.date_add(F.col("order_date"), grace_days + 1)).cast("long") * 86_400_000_000
    return dated.filter(
        F.col("order_date").isNotNull() & (F.unix_micros(F.col("received_at")) < cutoff_micros)
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per (order_date, category): sum of non-NaN sales and line count."""
    return lines.groupBy(*KEYS).agg(
        F.sum(nan_to_null("sales")).alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )


def start_daily_sales(
    spark: SparkSession,
    landing: str,
    changelog: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    grace_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running aggregation; every micro-batch appends its updated
    rows, tagged with the batch id, to ``changelog``."""
    totals = daily_totals(counted_lines(read_landing(spark, landing, max_files_per_trigger), grace_days))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(changelog)

    writer = (
        totals.writeStream.outputMode("update").foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_totals(changelog: DataFrame) -> DataFrame:
    """The latest row per key of the changelog (a replayed batch writes
    identical rows, so duplicates of one batch id are harmless)."""
    latest = changelog.groupBy(*KEYS).agg(
        F.max_by(F.struct("total_sales", "line_count"), F.col("batch_id")).alias("v")
    )
    return latest.select(*KEYS, "v.total_sales", F.col("v.line_count").cast("long").alias("line_count"))
