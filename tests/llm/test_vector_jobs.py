"""Vector search and near-duplicate vectors against brute force; all vectors are made up."""

import numpy as np
import pytest

from zaisan.llm import cover_tree, neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(4)
    values = random.normal(size=(400, 24))
    values[100:180] = values[7] + 0.1 * random.normal(size=(80, 24))  # one large group of near copies
    values[180:220] = values[9]  # and one of exact copies
    values = values.astype(np.float32)
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    return values.astype(np.float64), spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_vectors_against_all_pairs(vectors):
    values, rows = vectors
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.array([root[row].min() for row in linked])
    want = [(i, int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(unit))]
    want += [(1000 + i, 0, 1000 + i, True) for i in range(5)]
    assert sorted(map(tuple, cover_tree.near_vectors(rows).collect())) == want
    assert cover_tree.near_vectors(rows.where("false")).count() == 0


def test_nearest_against_brute_force(vectors):
    values, rows = vectors
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = total = 0
    for query, part in found.groupby("query_id"):
        scores = (values * values[query]).sum(1)
        scores[query] = -np.inf
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        assert np.array_equal(part["score"], scores[part["vec_id"]])
        want = np.lexsort((np.arange(len(scores)), -scores))[:10]
        hits, total = hits + len(set(want) & set(part["vec_id"])), total + 10
    assert total == 200 and hits / total >= 0.9
    # exact copies tie: the smallest ids win
    assert found[found["query_id"] == 200].sort_values("rank")["vec_id"].tolist() == [9, *range(180, 189)]


@pytest.mark.parametrize("spread", [1.0, 2.0])
def test_nearest_among_vectors_of_very_unequal_length(spark, spread):
    random = np.random.default_rng(11)
    values = random.normal(size=(1500, 32)) * np.exp(random.normal(0, spread, 1500))[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=20).toPandas()
    scores = values[::20] @ values.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    want = {(20 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:20]}
    assert len(want & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(want)


def test_small_and_empty_tables_give_all_candidates(vectors):
    rows = vectors[1].where("vec_id < 6")
    assert neighbours.nearest(rows, rows.where("vec_id = 0")).count() == 5
    assert neighbours.nearest(rows.where("false"), rows.where("false")).count() == 0


def test_vectors_of_other_lengths_change_nothing(spark):
    values = [[1.0, 0.1 * i, 0.0] for i in range(4)]
    rows = [(i, v, 1) for i, v in enumerate(values)] + [(10, [1.0] * 4, 1), (11, [1.0] * 4, 1), (12, [0.0] * 9, 1), (13, [1.0], 1)]
    made = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(made, made).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(i, j) for i in range(4) for j in range(4) if i != j} | {(10, 11), (11, 10)}
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cover_tree.near_vectors(made).collect()}
    assert links == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}
