"""Keep the news index current as articles arrive.

Each micro-batch writes the postings of the articles it carries as a segment of
their own, so nothing written before is rewritten.  Of an article sent several
times, the version with the greatest arrival value counts, in whatever order the
versions are delivered; one re-sent empty drops out.  Once ``FAN_IN`` segments of a
level have gathered, they are merged into one of the next level, without the
versions that were replaced.  A search so reads few segments however long the
stream runs, and a posting is rewritten once per level.

Which segments make up the index after a batch is written last, as that batch's
list.  A stop in the middle of a batch or a merge therefore leaves the lists before
it valid, and the batch is repeated under the same names.  Document frequencies are
computed when the index is read, which is why appends never touch old postings.
Merged segments stay on disk, as a reader may still be using them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zaisan.operators.customers import latest_rows
from zaisan.operators.search import term_frequencies

#: Segments of one level that are merged into one of the next.
FAN_IN = 8
SEGMENT = "name string, level int"


def _segments(spark: SparkSession, out_dir: str, names: list[str], table: str) -> DataFrame:
    """The rows of one table (``postings`` or ``versions``) of several segments."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{out_dir}/{name}/{table}") for name in names])


def _newest(spark: SparkSession, out_dir: str, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Postings and versions of the newest version of each article in the segments."""
    versions = _segments(spark, out_dir, names, "versions").groupBy("news_id").agg(F.max("version").alias("version"))
    postings = _segments(spark, out_dir, names, "postings")
    return postings.join(versions, ["news_id", "version"], "left_semi"), versions


def _write(out_dir: str, name: str, postings: DataFrame, versions: DataFrame) -> None:
    postings.write.mode("overwrite").parquet(f"{out_dir}/{name}/postings")
    versions.write.mode("overwrite").parquet(f"{out_dir}/{name}/versions")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, arrival: str, fan_in: int = FAN_IN) -> None:
    """Add a segment with the articles of one micro-batch, and merge levels that are full."""
    spark = batch.sparkSession
    live = [] if batch_id == 0 else [
        (r["name"], r["level"]) for r in spark.read.schema(SEGMENT).parquet(f"{out_dir}/lists/batch={batch_id - 1}").collect()]
    # Equal arrival values: the later batch counts, and within one the greater text.
    version = F.struct(F.col(arrival).alias("arrival"), F.lit(batch_id).cast("long").alias("batch"))
    sent = batch.where("news_id is not null").select(
        "news_id", "content", version.alias("version"), F.struct(arrival, "content").alias("_order"))
    articles = latest_rows(sent, "news_id", "_order").select("news_id", "version", "content").persist()
    try:
        _write(out_dir, f"segment-{batch_id}-0", term_frequencies(articles, ["news_id", "version"], "content"),
               articles.select("news_id", "version"))
    finally:
        articles.unpersist()
    live.append((f"segment-{batch_id}-0", 0))
    level = 0
    while len(full := [name for name, at in live if at == level]) >= fan_in:
        level += 1
        merged = f"segment-{batch_id}-{level}"
        _write(out_dir, merged, *_newest(spark, out_dir, full))
        live = [(name, at) for name, at in live if name not in full] + [(merged, level)]
    spark.createDataFrame(live, SEGMENT).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/lists/batch={batch_id}")


def start(stream: DataFrame, out_dir: str, checkpoint: str, arrival: str, available_now: bool = True,
          fan_in: int = FAN_IN) -> StreamingQuery:
    """Start the index stream; the greatest value of the column ``arrival`` marks an article's newest version."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir, arrival, fan_in)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_segments(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the segments that make up the index after the last complete batch."""
    lists = spark.read.schema(f"{SEGMENT}, batch bigint").parquet(f"{out_dir}/lists")
    last = lists.agg(F.max("batch")).first()[0]
    return [r["name"] for r in lists.where(F.col("batch") == last).orderBy("name").collect()]


def current_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(news_id, term, tf, df)`` of the newest version of every article seen."""
    current = _newest(spark, out_dir, live_segments(spark, out_dir))[0]
    df = current.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return current.join(df, "term").select("news_id", "term", "tf", "df")
