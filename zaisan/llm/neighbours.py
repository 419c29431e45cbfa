"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation, three rounds of random signs and a Hadamard transform,
turns a vector; its bucket is the signed axis it then lies nearest to.  Near
vectors share buckets often.  A query looks into the buckets of its nearest axes
in each of several tables, and all candidates are compared exactly.

Buckets know angles only, but a long vector has a large inner product at a wide angle
too.  So a vector longer than most is stored under several of its nearest axes, as many
as it is times longer than the median.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zaisan.llm.storage import written
from zaisan.llm.vectors import lengths, matrix, usable_vectors

BLOCK = 4096  # vectors of a bucket compared at once
QUERIES = 512  # queries compared with them


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the pseudo-rotation of one table, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng(table)
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], size)
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            width *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector: 2 i for axis i, 2 i + 1 for its opposite."""
    turned = rotated(vectors, table)
    signed = np.stack([turned, -turned], 2).reshape(len(turned), -1)
    return np.argsort(-signed, 1, kind="stable")[:, :probes]


def _hashed(vectors: DataFrame, tables: int, probes: int, usual: float | None = None) -> DataFrame:
    """Adds ``bucket``: one row per vector, table and probed axis.

    With a ``usual`` length, a vector gets ``probes`` axes for each time that it has that length.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = matrix(part.column(1))
                times = np.fmax(1, np.linalg.norm(values, axis=1) // usual) if usual else np.ones(len(values))
                for table in range(tables):
                    axes = nearest_axes(values, table, int(min(times.max() * probes, 1 << 30)))
                    rows, place = np.nonzero(np.arange(axes.shape[1]) < times[:, None] * probes)
                    bucket = pa.array(axes[rows, place].astype(np.int64) + (table << 32))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), bucket],
                        names=["id", "vector", "bucket"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id {kind}, vector array<double>, bucket long")


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Rows with a ``block`` inside their bucket, of about ``size`` rows, and the number of blocks per bucket."""
    counts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return rows.join(counts, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks"), counts


def _best(k: int):
    """The ``k`` nearest vectors of a block for each query of a block."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(vectors) and len(queries):
            values, asked = matrix(vectors["vector"]), matrix(queries["vector"])
            ids, names = vectors["id"].to_numpy(), queries["id"].to_numpy()
            for first in range(0, len(names), QUERIES):
                scores = asked[first:first + QUERIES] @ values.T
                scores[names[first:first + QUERIES, None] == ids[None, :]] = -np.inf
                cut = np.partition(scores, -k, 1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
                for i, (row, least) in enumerate(zip(scores, cut), first):
                    # All ties at the cut stay until the exact scores and ids decide.
                    room = 1e-9 * max(1.0, abs(least)) if least > -np.inf else 0.0
                    near = np.flatnonzero((row > -np.inf) & (row >= least - room))
                    exact = (values[near] * asked[i]).sum(1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found[0].append(np.full(len(best), names[i]))
                    found[1].append(ids[near][best])
                    found[2].append(exact[best])
        parts = [np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(found, ("i8", "i8", "f8"))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))
    return run


def _candidates(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usual = vectors.agg(F.percentile_approx(length, 0.5)).first()[0]
    stored, stored_blocks = _blocks(written(_hashed(vectors, tables, 1, usual), "buckets"), BLOCK)
    asked, asked_blocks = _blocks(written(_hashed(queries, tables, probes), "probes"), BLOCK)
    # Every block of a bucket's vectors meets every block of its queries.
    each = lambda counts, name: counts.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias(name))
    left = stored.withColumnRenamed("block", "own").join(each(asked_blocks, "other"), "bucket")
    right = asked.withColumnRenamed("block", "other").join(each(stored_blocks, "own"), "bucket")
    keys = ["bucket", "own", "other"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)) \
        .applyInArrow(_best(k), "query_id long, vec_id long, score double")


def _nearest(vectors: DataFrame, asked: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """:func:`nearest` for vectors of one length."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def top(found: DataFrame) -> DataFrame:
        return written(found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
                       .where(F.col("rank") <= k), "nearest")

    found = top(_candidates(vectors, asked, k, tables, probes))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = written(asked.join(full, "id", "left_anti"), "short")
    if not short.isEmpty():
        more = top(_candidates(vectors, short, k, 1, 1 << 30))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = 4, probes: int = 32) -> DataFrame:
    """The ``k`` nearest found rows for each query: ``(query_id, rank, vec_id, score)``.

    ``score`` is the inner product of the original vectors in double precision;
    the largest is nearest and ties go to the smaller id.  A query never finds
    its own id, nor a vector of another length.  A query that finds fewer than ``k`` looks into every bucket, so
    only a table with fewer rows of its length gives fewer.  Null, zero and non-finite vectors
    neither ask nor answer; rows with equal ids count as one; other columns are ignored.
    """
    vectors = written(usable_vectors(rows, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    asked = written(usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"]), "queries")
    parts = [_nearest(*(x.where(F.size("vector") == size) for x in (vectors, asked)), k, tables, probes)
             for size in lengths(asked) or [0]]
    return reduce(DataFrame.unionByName, parts)
