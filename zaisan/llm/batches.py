"""Python work on whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: list[StructField],
              prepare: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """One row per document: its id and a tuple of values computed from its text.

    ``prepare`` runs once per task and returns the function applied to each text,
    so tables and caches live as long as the task.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField(id_col, chosen.schema["id"].dataType), *fields])
    arrow = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
             "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}
    kinds = [arrow[f.dataType.simpleString()] for f in fields]
    names = [id_col, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds the results held at once
                part = batch.slice(start, 500)
                values = [work(t.as_py()) for t in part.column(1)]
                columns = zip(*values) if values else [[] for _ in kinds]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, k) for v, k in zip(columns, kinds))], names=names)

    return chosen.mapInArrow(run, schema)
