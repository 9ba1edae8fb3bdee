"""Intermediate tables of multi-step corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salesloom.session import ensure_checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then read the files: a lost executor costs no recomputation,
    and Spark knows the table's real size when it picks a join.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
