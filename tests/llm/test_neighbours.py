import numpy as np

from inkwell.llm.neighbours import ClusterTree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def nearest(rows, queries, k):
    found = set()
    for query, vector in queries:
        near = sorted((-float(np.dot(np.float32(v).astype(float), np.float32(vector).astype(float))), i) for i, v in rows if i != query)
        found |= {(query, rank, i) for rank, (_, i) in enumerate(near[:k], 1)}
    return found


def answers(df):
    return {(r.query_id, r["rank"], r.vec_id) for r in df.collect()}


def test_recall_with_a_large_group_of_equal_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.3 * rng.normal(size=16)).tolist() if i % 3 else [1.0] * 16) for i in range(3000)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "'x' as vector")
    queries = vectors.where("vec_id % 20 = 0")
    found = answers(nearest_neighbours(vectors, queries, k=10))
    want = nearest(rows, [r for r in rows if r[0] % 20 == 0], 10)
    assert len(found) == len(want) == 1500
    assert len({(q, i) for q, _, i in found} & {(q, i) for q, _, i in want}) >= 0.9 * len(want)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [2.0, 1.0]), (3, [2.0, 1.0]), (4, [-1.0, 0.0]), (5, [1.0, 0.0])]
    odd = [(6, None), (7, [0.0, 0.0]), (8, [None, 1.0]), (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [1.0]), (12, []), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    usable = {i: v for i, v in rows}.items()
    assert answers(nearest_neighbours(vectors, vectors, k=3)) == nearest(usable, usable, 3)
    assert answers(nearest_neighbours(vectors, vectors, k=20)) == nearest(usable, usable, 20)
    assert nearest_neighbours(vectors.limit(0), vectors, k=3).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0), k=3).count() == 0


def test_a_full_walk_visits_every_leaf_once():
    x = np.random.default_rng(2).normal(size=(900, 8))
    tree = ClusterTree(x)
    walks = tree.walks(x[:5], tree.n_leaves)
    assert tree.n_leaves > 18 and all(sorted(w) == list(range(tree.n_leaves)) for w in walks)
    assert set(tree.place(x)) == set(range(tree.n_leaves))
    assert np.mean([w[0] == leaf for w, leaf in zip(tree.walks(x, 1), tree.place(x))]) > 0.3
