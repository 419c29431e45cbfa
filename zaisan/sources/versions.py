"""Tables that are replaced as a whole, on storage without transactions.

Each version has a folder of its own, and counts once its entry in the list of complete
versions is written.  A job that stops half-way leaves the last complete version valid.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENTRY = "number int, path string"


def _last(spark: SparkSession, folder: str):
    try:
        return spark.read.schema(ENTRY).parquet(f"{folder}/complete").orderBy(F.desc("number")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(spark: SparkSession, folder: str, schema: StructType) -> DataFrame | None:
    """The last complete version of the table in ``folder``, None before the first."""
    last = _last(spark, folder)
    return spark.read.schema(schema).parquet(last["path"]) if last else None


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version; it may itself read the one before."""
    spark, last = df.sparkSession, _last(df.sparkSession, folder)
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.createDataFrame([(last["number"] + 1 if last else 1, path)], ENTRY).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/complete")
    return spark.read.schema(df.schema).parquet(path)
