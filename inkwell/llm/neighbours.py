"""Nearest neighbours by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample and every vector is filed under one of its leaves.
A query walks the tree best cluster first and visits as many leaves as a calibration
found necessary: sample queries are compared with all vectors, and visits widen until
enough of their true neighbours lie in the visited leaves. Leaves are dealt into cells of
bounded size; a query is sent once to each cell that holds leaves of its walk.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import stored
from inkwell.session import ship_package

BRANCHES, LEAF_ROWS, SAMPLE_ROWS = 8, 50, 20_000
CELL_ROWS = 50_000
CALIBRATION_QUERIES = 200


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class ClusterTree:
    """Nested k-means clusters. ``leaf[n]`` is the number of node n as a leaf, or -1."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, seed: int = 5):
        self.centres, self.children, self.leaf = [np.zeros(sample.shape[1])], [[]], [-1]
        self.n_leaves, rng = 0, np.random.default_rng(seed)
        waiting = [(0, np.arange(len(sample)))]
        while waiting:
            node, rows = waiting.pop()
            groups = self._split(sample[rows], branches, rng) if len(rows) > leaf_rows else []
            if len(groups) < 2:
                self.leaf[node], self.n_leaves = self.n_leaves, self.n_leaves + 1
                continue
            for centre, members in groups:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[members]))
                self.centres.append(centre)
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> list[tuple[np.ndarray, np.ndarray]]:
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(rounds):
            nearest = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
            present = np.unique(nearest)
            centres = np.array([x[nearest == c].mean(0) for c in present])
            nearest = np.searchsorted(present, nearest)
        return [(centre, np.flatnonzero(nearest == c)) for c, centre in enumerate(centres)]

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector, down the nearest centres."""
        found, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                below = np.array(self.children[node])
                centres = self.centres[below]
                nearest = np.argmin((centres ** 2).sum(1) - 2 * x[rows] @ centres.T, axis=1)
                waiting += [(child, rows[nearest == c]) for c, child in enumerate(below)]
        return found

    def walks(self, queries: np.ndarray, visits: int) -> list[list[int]]:
        """For each query the first ``visits`` leaves, the most promising cluster first."""
        found = []
        for nearness in -(queries @ self.centres.T):
            nearness = nearness.tolist()
            queue, leaves = [(0.0, 0)], []
            while queue and len(leaves) < visits:
                _, node = heapq.heappop(queue)
                if self.leaf[node] >= 0:
                    leaves.append(self.leaf[node])
                for child in self.children[node]:
                    heapq.heappush(queue, (nearness[child], child))
            found.append(leaves)
        return found


def nearest_rows(queries: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``k`` rows of ``x`` nearest to each query; of equally near
    ones the first."""
    scores = queries @ x.T
    if len(x) > k:
        limit = np.partition(scores, len(x) - k, axis=1)[:, len(x) - k]
        query, row = np.nonzero(scores >= limit[:, None])
    else:
        query, row = (i.ravel() for i in np.indices(scores.shape))
    return first_of_each(query, row, scores[query, row], k)


def first_of_each(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


def _on_vectors(df: DataFrame, schema: str, run: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]], size: int,
                rows: int = 2000) -> DataFrame:
    """``run`` on slices of ``df`` and the matrix of their column ``vector``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield from run(part, matrix(part["vector"], size))

    return df.mapInArrow(apply, schema)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id, vector`` of the finite vectors other than zero that have the commonest length,
    and that length."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    lengths = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    return found.where(F.size("vector") == size), size


def _leaf_visits(filed: DataFrame, queries: DataFrame, tree: ClusterTree, size: int, k: int, recall: float) -> int:
    """The visits after which the walks of sample queries have met the share ``recall`` of
    their true neighbours among all vectors."""
    share = CALIBRATION_QUERIES / max(queries.count(), 1)
    sample = queries.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("vector").toArrow()
    asked = matrix(sample["vector"].combine_chunks(), size) if len(sample) else np.zeros((0, size))
    shared = filed.sparkSession.sparkContext.broadcast(asked)

    def compare(part: pa.RecordBatch, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        query, row, score = nearest_rows(shared.value, x, k)
        yield pa.RecordBatch.from_pydict({"query": query, "leaf": part["leaf"].to_numpy()[row], "score": score})

    near = _on_vectors(filed.select("leaf", "vector"), "query long, leaf long, score double", compare, size)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = near.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "leaf").collect()  # k rows a sample query
    place = [{leaf: i for i, leaf in enumerate(walk, 1)} for walk in tree.walks(asked, tree.n_leaves)]
    needed = sorted(place[r["query"]][r["leaf"]] for r in true)
    return needed[min(int(recall * len(needed)), len(needed) - 1)] if needed else tree.n_leaves


def _deal(leaf_sizes: dict[int, int], n_leaves: int, cell_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first cell of each leaf and the number of cells it is cut into."""
    first, parts, cell, held = np.zeros(n_leaves, np.int64), np.ones(n_leaves, np.int64), 0, 0
    for leaf in range(n_leaves):
        rows = leaf_sizes.get(leaf, 0)
        if held and held + rows > cell_rows:
            cell, held = cell + 1, 0
        first[leaf], parts[leaf] = cell, max(1, -(-rows // cell_rows))
        cell, held = (cell, held + rows) if parts[leaf] == 1 else (cell + parts[leaf], 0)
    return first, parts


CELL_ROW = "cell long, is_query boolean, leaf long, id long, vector array<{kind}>, ids array<long>, leaves array<long>"


def search_cells(size: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answers queries from rows sorted by cell, vectors before queries. The vectors of one
    cell are held; the queries stream past them."""

    def answer(part: pa.RecordBatch, x: np.ndarray, leaf: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        asked, walks = matrix(part["vector"], size), part["leaves"]
        owner, wanted = np.repeat(np.arange(len(asked)), walks.value_lengths().to_numpy()), walks.flatten().to_numpy()
        order = np.argsort(wanted, kind="stable")
        owner, wanted, found = owner[order], wanted[order], []
        for visited in np.unique(wanted):
            start, end = np.searchsorted(leaf, [visited, visited + 1])
            who = owner[slice(*np.searchsorted(wanted, [visited, visited + 1]))]
            if end > start:
                query, row, score = nearest_rows(asked[who], x[start:end], k)
                found.append((who[query], row + start, score))
        query, row, _ = first_of_each(*map(np.concatenate, zip(*found)), k) if found else (np.zeros(0, np.int64),) * 3
        exact = np.einsum("ij,ij->i", asked[query], x[row])
        return pa.RecordBatch.from_arrays([part["id"].take(pa.array(query)), pa.array(exact), ids.take(pa.array(row))], ["query", "score", "ids"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, ready = None, [], None
        for batch in batches:
            bounds = np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
            queries = np.flatnonzero(np.diff(batch["is_query"].to_numpy(zero_copy_only=False).astype(np.int8))) + 1
            starts = np.unique([0, *bounds, *queries, *range(0, batch.num_rows, 1000)])
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                if not len(part):
                    continue
                if part["cell"][0].as_py() != cell:
                    cell, held, ready = part["cell"][0].as_py(), [], None
                if not part["is_query"][0].as_py():
                    held.append((matrix(part["vector"], size), part["leaf"].to_numpy(), part["ids"]))
                elif held or ready:
                    if not ready:
                        x, leaf, ids = zip(*held)
                        ready, held = (np.concatenate(x), np.concatenate(leaf), pa.concat_arrays(ids)), []
                    yield answer(part, *ready)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``queries``, itself
    left out: ``query_id, rank, <id_col>, score``. Found approximately; about the share
    ``recall`` of the true neighbours is among them. Ties go to the smaller id.

    Vectors that are NULL, zero, hold NULL or infinite components or lack the usual length
    take no part, nor do rows without an id. Repeated rows count once; an id with several
    vectors is searched with each. Equal vectors are compared once, whatever their number.
    With fewer than ``k`` other vectors all are returned; an empty table gives no rows. The
    tree is fitted on about 20,000 vectors and calibrated with about 200 queries."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable, size = usable_vectors(vectors, id_col, vector_col)
    kind = dict(usable.dtypes)["vector"].removeprefix("array<").removesuffix(">")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's neighbours.
    same = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    few = usable.withColumn("n", same).where(F.col("n") <= k + 1)
    distinct = stored(spark, few.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "vector", "ids"), "vectors")
    asked, _ = usable_vectors(queries, id_col, vector_col)
    asked = stored(spark, asked.distinct().alias("q").join(distinct.alias("v"), F.expr("q.vector = v.vector")).select("q.id", F.col("v.id").alias("same_as")), "queries")

    share = SAMPLE_ROWS / max(distinct.count(), 1)
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000_000)) < int(share * 1_000_000_000) + 1).select("vector").toArrow()
    tree = ClusterTree(matrix(sample["vector"].combine_chunks(), size) if len(sample) else np.zeros((0, size)))
    shared = spark.sparkContext.broadcast(tree)

    def file(part: pa.RecordBatch, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.place(x))], [*part.schema.names, "leaf"])

    filed = stored(spark, _on_vectors(distinct, f"id long, vector array<{kind}>, ids array<long>, leaf long", file, size), "leaves")
    searched = stored(spark, filed.join(asked.select(F.col("same_as").alias("id")).distinct(), "id").select("id", "vector"), "searches")
    visits = _leaf_visits(filed, searched, tree, size, k, recall)
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row a leaf, at most the sample's
    wide = max(1000, min(CELL_ROWS, sum(sizes.values()) // (2 * spark.sparkContext.defaultParallelism)))
    first, parts = _deal(sizes, tree.n_leaves, wide)
    cells = spark.createDataFrame([(i, int(f), int(p)) for i, (f, p) in enumerate(zip(first, parts))], "leaf long, first long, parts long")
    columns = CELL_ROW.format(kind=kind)

    def route(part: pa.RecordBatch, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = []
        for at, walk in enumerate(shared.value.walks(x, visits)):
            by_cell: dict[int, list[int]] = {}
            for leaf in walk:
                for cell in range(first[leaf], first[leaf] + parts[leaf]):
                    by_cell.setdefault(cell, []).append(leaf)
            rows += [(at, cell, leaves) for cell, leaves in by_cell.items()]
        at, cell, leaves = zip(*rows)
        chosen, n = part.take(pa.array(at)), len(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell, pa.int64()), pa.array([True] * n), pa.nulls(n, pa.int64()), chosen["id"], chosen["vector"],
             pa.nulls(n, pa.list_(pa.int64())), pa.array(leaves, pa.list_(pa.int64()))],
            ["cell", "is_query", "leaf", "id", "vector", "ids", "leaves"])

    held = filed.join(F.broadcast(cells), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("cell"), F.lit(False).alias("is_query"), "leaf", "id", "vector", "ids",
        F.lit(None).cast("array<long>").alias("leaves"))
    rows = held.union(_on_vectors(searched, columns, route, size, rows=500))
    rows = rows.repartition("cell").sortWithinPartitions("cell", "is_query", "leaf", "id")
    found = rows.mapInArrow(search_cells(size, k + 1), "query long, score double, ids array<long>")
    near = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id")))
    found = found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list(near))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), F.col("same_as").alias("query")).join(found, "query")
            .select("query_id", F.posexplode(others).alias("rank", "n"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("n.id").alias(id_col), (-F.col("n.far")).alias("score")))
