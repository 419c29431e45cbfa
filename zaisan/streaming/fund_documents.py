"""Chunk fund reports as they land in a folder, each file once.

The folder is read with Structured Streaming's ``binaryFile`` source, which
records the files it has handed out in the checkpoint, so a restart resumes
after the last committed batch.  Each micro-batch is parsed and chunked like
the batch job; paths already chunked by an earlier batch are skipped, so a
file delivered again under the same path is not chunked twice.  Outputs are
written per batch id, so a batch replayed after a failure replaces its own
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zaisan.operators import documents as doc_ops

SEEN_SCHEMA = "relative_path string, batch bigint"


def file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving below ``folder`` as a stream of ``(relative_path, size, last_modified, content)``."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = folder.rstrip("/")
    raw = reader.load(root)
    prefix = root.split("://")[-1] + "/"
    rel = F.expr(f"substring(path, instr(path, '{prefix}') + {len(prefix)})")
    return raw.select(rel.alias("relative_path"), F.col("length").alias("size"),
                      F.col("modificationTime").alias("last_modified"), "content")


def _seen(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    try:
        seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{out_dir}/seen")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        seen = spark.createDataFrame([], SEEN_SCHEMA)
    return seen.filter(F.col("batch") < batch_id).select("relative_path")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    new = (doc_ops.matching_files(batch).dropDuplicates(["relative_path"])
           .join(_seen(spark, out_dir, batch_id), "relative_path", "left_anti"))
    part = f"batch={batch_id}"
    chunks = doc_ops.chunk_documents(doc_ops.parse_documents(new))
    chunks.write.mode("overwrite").parquet(f"{out_dir}/chunks/{part}")
    new.select("relative_path").write.mode("overwrite").parquet(f"{out_dir}/seen/{part}")


def start(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def chunks(spark: SparkSession, out_dir: str) -> DataFrame:
    """All chunks written so far."""
    return spark.read.schema(doc_ops.CHUNK_SCHEMA + ", batch bigint").parquet(f"{out_dir}/chunks") \
        .drop("batch")
