"""Shared scratch storage of the text jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from zaisan.session import checkpoint_root


def shared_path(spark: SparkSession, name: str) -> str:
    """An unused path below the session's checkpoint folder, with its scheme kept."""
    checkpoint_root(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read again.

    Later steps read the stored rows, so a lost executor never repeats the work
    above and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
