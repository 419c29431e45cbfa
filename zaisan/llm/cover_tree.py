"""Near-duplicate vectors by a dual traversal of a cover tree.

A node of the tree is a centre with all vectors assigned to it and the radius that
covers them; its children cover the same vectors with about half the radius.  Two
nodes whose centres are further apart than both radii and the distance in question
hold no pair, so their children are never looked at.  Spark traverses the upper
level, on centres from a bounded sample, and deals the remaining node pairs out to
tasks; each task goes on down from there.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaisan.llm.components import connected_components
from zaisan.llm.storage import written
from zaisan.llm.vectors import lengths, matrix, usable_vectors

NODE = 8192  # vectors of a node handled by one task
LEAF = 1024  # vectors compared directly


def spread_centres(vectors: np.ndarray, most: int, until: float = 0.0) -> np.ndarray:
    """Row numbers of centres, each the row farthest from all before it.

    Stops at ``most`` centres or once they cover all rows within ``until``.
    Any first part of the list covers the rows about as well as its size allows.
    """
    chosen = [0]
    near = vectors @ vectors[0]
    while len(chosen) < min(most, len(vectors)):
        far = int(near.argmin())
        if math.sqrt(max(0.0, 2 - 2 * near[far])) <= until:
            break
        chosen.append(far)
        near = np.maximum(near, vectors @ vectors[far])
    return np.array(chosen)


def assign(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit vector, and the distance to it."""
    products = vectors @ centres.T
    own = products.argmax(1)
    return own, np.sqrt(np.maximum(0.0, 2 - 2 * products[np.arange(len(own)), own]))


def traverse(a: np.ndarray, b: np.ndarray, reach: float, radius: float = 2.0):
    """Yields pairs of row sets of ``a`` and ``b`` that can hold vectors within ``reach``."""
    stack = [(np.arange(len(a)), np.arange(len(b)), radius)]
    while stack:
        rows, cols, radius = stack.pop()
        if max(len(rows), len(cols)) <= LEAF:
            yield rows, cols
            continue
        sides = []
        for values, own in ((a, rows), (b, cols)):
            centres = values[own][spread_centres(values[own], 16, radius / 2)]
            child, far = assign(values[own], centres)
            parts = [(own[child == i], far[child == i].max(initial=0.0), c) for i, c in enumerate(centres)]
            sides.append([p for p in parts if len(p[0])])
        pairs = [(x, y) for x in sides[0] for y in sides[1]
                 if math.sqrt(max(0.0, 2 - 2 * float(x[2] @ y[2]))) <= x[1] + y[1] + reach + 1e-9]
        if 2 * len(pairs) > len(sides[0]) * len(sides[1]):  # nothing to gain further down
            for i in range(0, len(rows), LEAF):
                for j in range(0, len(cols), LEAF):
                    yield rows[i:i + LEAF], cols[j:j + LEAF]
        else:
            stack += [(x[0], y[0], radius / 2) for x, y in pairs]


def contract(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node reachable from each of ``nodes`` nodes over the edges ``(a, b)``."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new][root]
        if (new == root).all():
            return root
        root = new


def _links(cosine: float):
    """Links between two nodes: per vector their number, and one edge to what it is connected with."""
    reach = math.sqrt(2 - 2 * cosine)

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        if key[0].as_py() == key[1].as_py():
            right = left  # a node with itself: both sides are the same rows
        names = np.concatenate([t["id"].to_numpy() for t in ([left] if right is left else [left, right])])
        copies = np.concatenate([t["copies"].to_numpy() for t in ([left] if right is left else [left, right])])
        a, b = matrix(left["vector"]), matrix(right["vector"])
        shift = 0 if right is left else len(a)
        links, root = np.zeros(len(names), np.int64), np.arange(len(names))
        for rows, cols in traverse(a, b, reach) if len(a) and len(b) else ():
            i, j = np.nonzero(a[rows] @ b[cols].T >= cosine)
            i, j = rows[i], cols[j] + shift
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if shift:
                np.add.at(links, j, copies[i])
            if len(i):
                root = contract(np.concatenate([i, np.arange(len(root))]), np.concatenate([j, root]), len(root))
        use = np.flatnonzero(links)
        return pa.table({"id": names[use], "links": links[use], "other": names[root[use]]})
    return run


def _linked(unit: DataFrame, cosine: float, sample: int) -> DataFrame:
    """``(id, links, component)`` of vectors of one length."""
    spark = unit.sparkSession

    def normal(batches):
        import hashlib
        for batch in batches:
            values = matrix(batch.column(1))
            values = values / np.linalg.norm(values, axis=1, keepdims=True)
            digests = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values + 0.0]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(
                    np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel()))],
                names=["id", "same", "vector"]) if len(values) else batch.slice(0, 0)

    kind = unit.schema["id"].dataType.simpleString()
    unit = written(unit.where("id is not null").mapInArrow(normal, f"id {kind}, same binary, vector array<double>"), "unit")
    classes = written(unit.groupBy("same").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "classes")
    vectors = unit.join(classes, (unit["same"] == classes["same"]) & (unit["id"] == classes["node"])) \
        .select("id", "copies", "vector").dropDuplicates(["id"])
    size = classes.count()

    # The upper level: centres from a bounded sample, one for each NODE vectors, at most 256.
    some = unit.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    if not size:
        found = spark.createDataFrame([], f"id {kind}, links long, other {kind}")
    else:
        some = np.stack(some.to_list())
        centres = some[spread_centres(some, min(256, -(-size // NODE)))]

        def place(batches):
            for batch in batches:
                if batch.num_rows:
                    own, far = assign(matrix(batch.column(2)), centres)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(own.astype(np.int64)), pa.array(far)],
                        names=["id", "copies", "vector", "centre", "far"])

        placed = written(vectors.mapInArrow(
            place, f"id {kind}, copies long, vector array<double>, centre long, far double"), "placed")
        nodes = placed.groupBy("centre").agg(F.max("far").alias("far"), F.ceil(F.count("*") / NODE).alias("parts")).collect()
        reach = math.sqrt(2 - 2 * cosine)
        apart = lambda x, y: math.sqrt(max(0.0, 2 - 2 * float(centres[x["centre"]] @ centres[y["centre"]])))
        near = [(x["centre"], y["centre"]) for x in nodes for y in nodes
                if x["centre"] <= y["centre"] and apart(x, y) <= x["far"] + y["far"] + reach + 1e-9]
        parts = spark.createDataFrame([(r["centre"], r["parts"]) for r in nodes], "centre long, parts long")
        pieces = parts.select("centre", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
        piece = lambda name: pieces.select(F.col("centre").alias(f"c{name}"), (F.col("centre") * (1 << 32) + F.col("part")).alias(name))
        pairs = spark.createDataFrame(near, "ca long, cb long").join(piece("a"), "ca").join(piece("b"), "cb") \
            .where("ca < cb or a <= b").select("a", "b")
        placed = placed.join(parts, "centre").select(
            "id", "copies", "vector", (F.col("centre") * (1 << 32) + F.pmod(F.xxhash64("id"), "parts")).alias("piece"))
        left = placed.toDF("id", "copies", "vector", "a").join(pairs, "a")
        right = placed.toDF("id", "copies", "vector", "b").join(pairs.toDF("a", "b"), "b")
        found = written(left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
                        .applyInArrow(_links(cosine), f"id {kind}, links long, other {kind}"), "links")

    component = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = classes.join(found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left") \
        .join(component, "node", "left") \
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    return unit.select("id", "same").join(classes, "same").select("id", "links", "component")


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                 sample: int = 4096) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``cosine``: all pairs, none missed.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row: how many
    other vectors it is linked to directly, the smallest id reachable, and
    whether that is its own.  Equal vectors are compared once, as a class with a
    number of copies.  Null, zero and non-finite vectors link with
    nothing, and vectors of different lengths not with each other.
    Rows with equal ids count as one vector each; other columns are ignored.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    parts = [_linked(vectors.where(F.size("vector") == size), cosine, sample) for size in lengths(vectors, 2) or [0]]
    known = reduce(DataFrame.unionByName, parts).dropDuplicates(["id"])
    return rows.select(F.col(id_col).alias("id")).join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(False)).alias("kept"))
